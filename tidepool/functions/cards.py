"""Payment card checks: cleaning, brand by prefix and length, and the Luhn check digit."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def clean_number(number: Column) -> Column:
    """The card number with spaces and dashes removed."""
    return F.regexp_replace(number, r"[ \-]", "")


def luhn_ok(digits: Column) -> Column:
    """Luhn check of a digits-only string: from the right, every second digit is
    doubled (less 9 when above 9) and the total must end in 0."""
    vals = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, F.when(c.try_cast("int") * 2 > 9, c.try_cast("int") * 2 - 9).otherwise(c.try_cast("int") * 2)
    ).otherwise(c.try_cast("int")))
    total = F.aggregate(vals, F.lit(0), lambda acc, x: acc + x)
    return (F.length(digits) > 0) & (total % 10 == 0)


def card_brand(digits: Column) -> Column:
    """'visa', 'mastercard', 'amex' or 'discover' from prefix and digit count, else null."""
    n = F.length(digits)
    p2 = F.substring(digits, 1, 2).try_cast("int")
    p4 = F.substring(digits, 1, 4).try_cast("int")
    all_digits = digits.rlike(r"^[0-9]+$")
    return (F.when(~all_digits, F.lit(None).cast("string"))
             .when(digits.startswith("4") & (n == 16), "visa")
             .when((((p2 >= 51) & (p2 <= 55)) | ((p4 >= 2221) & (p4 <= 2720))) & (n == 16), "mastercard")
             .when(((p2 == 34) | (p2 == 37)) & (n == 15), "amex")
             .when((digits.startswith("6011") | (p2 == 65)) & (n == 16), "discover"))
