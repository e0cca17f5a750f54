import pytest

from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tidepool.plans import cards as K
from tidepool.plans import shop as S

CASES = [
    ("daily_order_totals", S.daily_order_totals, S.DAILY_ORDER_TOTALS_SQL),
    ("top_products_by_quantity", S.top_products_by_quantity, S.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("product_categories", S.product_categories, S.PRODUCT_CATEGORIES_SQL),
    ("product_id_kmers", S.product_id_kmers, S.PRODUCT_ID_KMERS_SQL),
    ("search_products", S.search_products, S.SEARCH_PRODUCTS_SQL),
    ("build_label_index", S.build_label_index, S.BUILD_LABEL_INDEX_SQL),
    ("lookup_cart_products", S.lookup_cart_products, S.LOOKUP_CART_PRODUCTS_SQL),
    ("cart_state", S.cart_state, S.CART_STATE_SQL),
    ("insert_cart_lines_checked", S.insert_cart_lines_checked, S.INSERT_CART_LINES_CHECKED_SQL),
    ("match_ads_with_fallback", S.match_ads_with_fallback, S.MATCH_ADS_WITH_FALLBACK_SQL),
    ("convert_catalog_prices", S.convert_catalog_prices, S.CONVERT_CATALOG_PRICES_SQL),
    ("catalog_value_by_category", S.catalog_value_by_category, S.CATALOG_VALUE_BY_CATEGORY_SQL),
    ("export_order_shards", S.export_order_shards, S.EXPORT_ORDER_SHARDS_SQL),
    ("screen_payments", S.screen_payments, S.SCREEN_PAYMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf)), rows_of_duck(duck, sql), name)


def test_recommend_unseen_counts_and_repeats(spark, sf, duck):
    got = S.recommend_unseen(spark, sf)
    rows = got.collect()
    again = sorted(tuple(r) for r in S.recommend_unseen(spark, sf).collect())
    assert sorted(tuple(r) for r in rows) == again
    exp = dict(duck.execute("""WITH s AS (SELECT DISTINCT user_id, i.product_id AS p FROM (SELECT user_id, unnest(items) AS i FROM checkout_orders)),
        k AS (SELECT s.user_id, count(*) FILTER (WHERE p IN (SELECT id FROM product_catalog)) AS n FROM s GROUP BY user_id),
        u AS (SELECT DISTINCT user_id FROM checkout_orders)
        SELECT u.user_id, least(5, (SELECT count(*) FROM product_catalog) - coalesce(k.n, 0)) FROM u LEFT JOIN k USING (user_id)""").fetchall())
    counts = {}
    for r in rows:
        counts[r.user_id] = counts.get(r.user_id, 0) + 1
    assert {u: counts.get(u, 0) for u in exp} == exp
    seen = set(duck.execute("SELECT DISTINCT user_id, i.product_id FROM (SELECT user_id, unnest(items) AS i FROM checkout_orders)").fetchall())
    assert not any((r.user_id, r.product_id) in seen for r in rows)
    assert len(set((r.user_id, r.product_id) for r in rows)) == len(rows)


def test_price_orders_totals(spark, sf, duck):
    out = {r.order_id: r for r in S.price_orders(spark, sf).collect()}
    n_orders = duck.execute("SELECT count(DISTINCT order_id) FROM checkout_orders").fetchall()[0][0]
    assert len(out) == n_orders
    for r in out.values():
        if r.status == "ok":
            assert r.total == r.items_total + r.shipping
        else:
            assert r.total is None and r.items_total is None
    usd = [r for r in out.values() if r.currency == "USD" and r.status == "ok"]
    assert usd and all(str(r.shipping) == "8.990000000" for r in usd)


def test_card_encryption_round_trip(spark, sf, duck):
    keys = K.make_row_keys(spark, sf)
    users = duck.execute("SELECT count(DISTINCT user_id) FROM checkout_orders").fetchall()[0][0]
    assert keys.count() == users and keys.select("key").distinct().count() == users
    again = K.make_row_keys(spark, sf)
    assert sorted((r.user_id, bytes(r.key)) for r in again.collect()) == sorted((r.user_id, bytes(r.key)) for r in keys.collect())
    enc = K.encrypt_card_numbers(spark, sf)
    plain = dict(duck.execute("SELECT order_id, credit_card.credit_card_number FROM checkout_orders").fetchall())
    for r in enc.collect():
        assert len(r.card_enc) == len(plain[r.order_id].encode()) + 28
    dec = {r.order_id: r.card_number for r in K.decrypt_card_numbers(spark, sf).collect()}
    assert dec == plain


def test_price_orders_exact_against_python(spark, sf, duck):
    from decimal import Decimal
    from fractions import Fraction
    import math
    rates = {c: Fraction(Decimal(r)) for c, r in duck.execute("SELECT currency_code, units_per_euro FROM currency_rates").fetchall()}
    cat = {i: p for i, p in duck.execute("SELECT id, price_usd FROM product_catalog").fetchall()}

    def conv(nanos, a, b):
        e = Fraction(nanos) / rates[a]
        e = math.floor(e + Fraction(1, 2))
        return math.floor(e * rates[b])

    exp = {}
    seen = set()
    for oid, uid, cur, items in duck.execute("SELECT order_id, user_id, user_currency, items FROM checkout_orders").fetchall():
        if oid in seen:
            continue
        seen.add(oid)
        n = sum((it["quantity"] or 0) for it in items)
        ok = cur in rates
        total = 0
        for it in items:
            p = cat.get(it["product_id"])
            if p is None or p.get("currency_code") not in rates:
                ok = False
                continue
            if ok:
                total += conv(p["units"] * 10**9 + p["nanos"], p["currency_code"], cur) * (it["quantity"] or 0)
        if ok:
            ship = conv(8_990_000_000, "USD", cur)
            exp[oid] = (n, Decimal(total) / 10**9, Decimal(ship) / 10**9, Decimal(total + ship) / 10**9, "ok")
        else:
            exp[oid] = (n, None, None, None, "failed")
    got = {r.order_id: (r.n_items, r.items_total, r.shipping, r.total, r.status) for r in S.price_orders(spark, sf).collect()}
    assert got == exp


def test_screen_payments_against_python(spark, sf, duck):
    def luhn(d):
        total = 0
        for i, ch in enumerate(reversed(d)):
            x = int(ch)
            if i % 2 == 1:
                x *= 2
                if x > 9:
                    x -= 9
            total += x
        return total % 10 == 0

    def brand(d):
        if not d.isdigit():
            return None
        n = len(d)
        if d.startswith("4") and n == 16:
            return "visa"
        if (51 <= int(d[:2]) <= 55 or (len(d) >= 4 and 2221 <= int(d[:4]) <= 2720)) and n == 16:
            return "mastercard"
        if d[:2] in ("34", "37") and n == 15:
            return "amex"
        if (d.startswith("6011") or d[:2] == "65") and n == 16:
            return "discover"
        return None

    exp = {}
    for oid, cc in duck.execute("SELECT order_id, credit_card FROM checkout_orders").fetchall():
        d = cc["credit_card_number"].replace(" ", "").replace("-", "")
        b = brand(d)
        if not d.isdigit() or b is None or not luhn(d):
            res = "invalid_number"
        elif b not in ("visa", "mastercard"):
            res = "unaccepted_brand"
        elif cc["credit_card_expiration_year"] * 12 + cc["credit_card_expiration_month"] < 2024 * 12 + 5:
            res = "expired"
        else:
            res = "accepted"
        exp[oid] = (b, d[-4:], res)
    got = {r.order_id: (r.brand, r.last_four, r.result) for r in S.screen_payments(spark, sf).collect()}
    assert got == exp
