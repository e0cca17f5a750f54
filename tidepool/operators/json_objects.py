"""JSON objects as maps from field name to the field's JSON text, and edits of them by path.

Fields of any type stay as they are unless an edit names them, so documents without a
common schema can be changed in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# What an edit does to a field: from its JSON text (null if absent) to the new one (null removes it).
Change = Callable[[Column], Column]


def json_type(value: Column) -> Column:
    """The type of a JSON text, for instance STRING or ARRAY<STRING>; null for null."""
    return F.schema_of_variant(F.parse_json(value))


def as_text(value: Column) -> Column:
    """The text of a JSON string, null for anything else."""
    return F.when(json_type(value) == "STRING", F.variant_get(F.parse_json(value), "$", "string"))


def as_texts(value: Column) -> Column:
    """The elements of a JSON array of strings, null for anything else."""
    return F.when(json_type(value).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.variant_get(F.parse_json(value), "$", "array<string>"))


def is_number(value: Column) -> Column:
    return json_type(value).isin(*INTEGERS, "DOUBLE", "FLOAT") | json_type(value).startswith("DECIMAL")


def as_number(value: Column) -> Column:
    """The value of a JSON number, null for anything else."""
    return F.when(is_number(value), F.variant_get(F.parse_json(value), "$", "double"))


def quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def fields_of(value: Column) -> Column:
    """The fields of a JSON object; none for anything else."""
    none = F.create_map().cast("map<string,string>")
    fields = F.transform_values(F.from_json(value, "map<string,variant>"), lambda _, v: F.coalesce(F.to_json(v), F.lit("null")))
    return F.coalesce(F.when(json_type(value).startswith("OBJECT"), fields), none)


def object_text(fields: Column) -> Column:
    """The JSON object that holds ``fields``."""
    members = F.transform(F.map_entries(fields), lambda e: F.concat(quoted(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def edited(fields: Column, path: Sequence[str], change: Change) -> Column:
    """``fields`` after ``change`` of the field at ``path``.

    Objects on the way are made where they are absent or something else; their other
    fields stay.
    """
    name, *inner = path
    old = F.try_element_at(fields, F.lit(name))
    new = object_text(edited(fields_of(old), inner, change)) if inner else change(old)
    rest = F.map_filter(fields, lambda k, _: k != name)
    return F.when(new.isNull(), rest).otherwise(F.map_concat(rest, F.create_map(F.lit(name), new)))


def set_to(value: str) -> Change:
    """Set a field to a text."""
    return lambda _: quoted(F.lit(value))


def remove() -> Change:
    return lambda _: F.lit(None).cast("string")


def add(n: int) -> Change:
    """Add to a number; anything else becomes ``n``."""
    def change(old: Column) -> Column:
        value = F.parse_json(old)
        return (F.when(json_type(old).isin(*INTEGERS), (F.variant_get(value, "$", "bigint") + n).cast("string"))
                .when(is_number(old), (F.variant_get(value, "$", "double") + n).cast("string")).otherwise(F.lit(str(n))))
    return change


def _elements(value: Column) -> Column:
    """JSON texts of an array's elements; none for anything else."""
    inner = F.transform(F.from_json(value, "array<variant>"), lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    return F.coalesce(F.when(json_type(value).startswith("ARRAY"), inner), F.array().cast("array<string>"))


def _array_text(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def append_missing(text: str) -> Change:
    """Append a text to an array unless it holds it; anything else becomes an array of it."""
    def change(old: Column) -> Column:
        held, new = _elements(old), quoted(F.lit(text))
        return _array_text(F.when(F.array_contains(held, new), held).otherwise(F.array_append(held, new)))
    return change


def remove_all(text: str) -> Change:
    """Remove every element that equals a text from an array; anything else stays."""
    return lambda old: F.when(json_type(old).startswith("ARRAY"), _array_text(
        F.filter(_elements(old), lambda x: x != quoted(F.lit(text))))).otherwise(old)


def patch_objects(docs: DataFrame, where: Column, edits: Sequence[tuple[str, Change]], fields_col: str = "data",
                  flag_col: str = "patched") -> DataFrame:
    """Edit the objects in ``fields_col`` of the rows that match ``where``, and mark these rows.

    ``edits`` are pairs of a dotted path and a change, done in that order. ``where`` sees
    the rows as they were before; a null leaves the row alone.
    """
    out = docs.withColumn(flag_col, F.coalesce(where, F.lit(False)))
    for path, change in edits:
        out = out.withColumn(fields_col, F.when(F.col(flag_col), edited(F.col(fields_col), path.split("."), change))
                             .otherwise(F.col(fields_col)))
    return out
