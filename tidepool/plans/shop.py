"""Shop jobs over orders, carts, the catalog and currency rates.

Money is exact: prices are whole nanos in scale-0 decimals and conversions go
through euros with integral division. Spark chooses how to join the catalog and the
rate table from their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.functions import money
from tidepool.functions.dates import utc_date
from tidepool.operators import changes as M
from tidepool.operators import commerce as C
from tidepool.operators.ordering import top_k
from tidepool.plans.registry import job
from tidepool.session import new_output_dir
from tidepool.sources.files import load_json_records
from tidepool.sources.sinks import export_csv_shards, read_csv_typed
from tidepool.sources.tables import read_table

SHIPPING_USD_NANOS = 8_990_000_000  # flat shipping fee: 8.99 USD


def _orders(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Orders with repeated submissions (same order_id) counted once."""
    return read_table(spark, root, "checkout_orders", cols).dropDuplicates(["order_id"])


def _n_items(items: str = "items"):
    return F.aggregate(F.col(items), F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("long"))


@job
def daily_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items and shoppers per UTC day, each order counted once."""
    o = _orders(spark, root, ["order_id", "user_id", "placed_at", "items"])
    return (o.groupBy(utc_date("placed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(_n_items()).alias("n_items"),
                  F.countDistinct("user_id").alias("n_users")))


DAILY_ORDER_TOTALS_SQL = """WITH o AS (SELECT * FROM checkout_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS day, count(*) AS n_orders,
  CAST(sum(coalesce(list_sum([coalesce(i.quantity, 0) FOR i IN items]), 0)) AS BIGINT) AS n_items, count(DISTINCT user_id) AS n_users
FROM o GROUP BY 1"""


@job
def top_products_by_quantity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten products ordered in the largest quantity, each order counted once.

    Lines are first summed per order and product, which reuses the partitioning by
    order that removing repeated orders produced; one more shuffle by product then
    gives the totals and the order counts without a distinct-count expansion.
    """
    o = _orders(spark, root, ["order_id", "items"])
    lines = o.select("order_id", F.inline("items"))
    per_order = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("q"))
    agg = per_order.groupBy("product_id").agg(F.sum("q").cast("long").alias("quantity"),
                                              F.count(F.lit(1)).alias("n_orders"))
    return top_k(agg, [F.col("quantity").desc(), F.col("product_id").asc()], k)


TOP_PRODUCTS_BY_QUANTITY_SQL = """WITH o AS (SELECT * FROM checkout_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
l AS (SELECT order_id, unnest(items, recursive := true) FROM o)
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_id) AS n_orders FROM l
GROUP BY product_id ORDER BY quantity DESC, product_id LIMIT 10"""


@job
def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and category with the exact price."""
    cat = read_table(spark, root, "product_catalog", ["id", "name", "price_usd", "categories"])
    return cat.select(
        "id", F.explode(F.array_distinct("categories")).alias("category"), "name",
        F.col("price_usd.currency_code").alias("currency"),
        money.money_to_decimal(F.col("price_usd.units"), F.col("price_usd.nanos")).alias("price"))


PRODUCT_CATEGORIES_SQL = """SELECT id, unnest(list_distinct(categories)) AS category, name, price_usd.currency_code AS currency,
  CAST(CAST(price_usd.units AS HUGEINT) * 1000000000 + price_usd.nanos AS DECIMAL(28,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS price FROM product_catalog"""


@job
def product_id_kmers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Sliding substrings of length ``k`` of every product id, one row per position."""
    cat = read_table(spark, root, "product_catalog", ["id"])
    pos = F.explode(F.sequence(F.lit(1), F.length("id") - k + 1))
    return (cat.filter(F.length("id") >= k).select("id", pos.alias("pos"))
               .select("id", F.col("pos").cast("int"), F.substring(F.col("id"), F.col("pos"), F.lit(k)).alias("kmer")))


PRODUCT_ID_KMERS_SQL = """SELECT id, CAST(p AS INTEGER) AS pos, substr(id, p, 3) AS kmer FROM
(SELECT id, unnest(range(1, length(id) - 3 + 2)) AS p FROM product_catalog WHERE length(id) >= 3)"""


@job
def search_products(spark: SparkSession, root: str, query: str = "mug") -> DataFrame:
    """Case-blind substring search over names and descriptions."""
    cat = read_table(spark, root, "product_catalog", ["id", "name", "description"])
    q = F.lower(F.lit(query))
    hit = F.lower("name").contains(q) | F.coalesce(F.lower("description").contains(q), F.lit(False))
    return cat.filter(hit).select("id", "name")


SEARCH_PRODUCTS_SQL = """SELECT id, name FROM product_catalog WHERE contains(lower(name), 'mug') OR coalesce(contains(lower(description), 'mug'), false)"""


@job
def build_label_index(spark: SparkSession, root: str) -> DataFrame:
    """For each catalog category: its distinct products, sorted, and the smallest id as representative."""
    cat = read_table(spark, root, "product_catalog", ["id", "categories"])
    pairs = cat.select("id", F.explode("categories").alias("category")).distinct()
    return pairs.groupBy("category").agg(F.sort_array(F.collect_list("id")).alias("products"),
                                         F.min("id").alias("representative"))


BUILD_LABEL_INDEX_SQL = """WITH p AS (SELECT DISTINCT id, unnest(categories) AS category FROM product_catalog)
SELECT category, list_sort(list(id)) AS products, min(id) AS representative FROM p GROUP BY category"""


@job
def lookup_cart_products(spark: SparkSession, root: str) -> DataFrame:
    """Bulk catalog lookup for every product added to a cart, flagging unknown ids."""
    req = read_table(spark, root, "cart_events", ["product_id"]).filter(F.col("product_id").isNotNull()).distinct()
    cat = read_table(spark, root, "product_catalog", ["id", "name", "price_usd"]).select(
        F.col("id").alias("__id"), "name", money.money_to_decimal(F.col("price_usd.units"), F.col("price_usd.nanos")).alias("price"))
    j = req.join(cat, req.product_id == cat.__id, "left")
    return j.select("product_id", F.col("__id").isNotNull().alias("found"), "name", "price")


LOOKUP_CART_PRODUCTS_SQL = """SELECT r.product_id, c.id IS NOT NULL AS found, c.name,
  CAST(CAST(c.price_usd.units AS HUGEINT) * 1000000000 + c.price_usd.nanos AS DECIMAL(28,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS price
FROM (SELECT DISTINCT product_id FROM cart_events WHERE product_id IS NOT NULL) r LEFT JOIN product_catalog c ON r.product_id = c.id"""


@job
def cart_state(spark: SparkSession, root: str) -> DataFrame:
    """Current cart lines per shopper, rebuilt from add and empty events."""
    ev = read_table(spark, root, "cart_events", ["event_id", "user_id", "event_time", "action", "product_id", "quantity"])
    return C.cart_state(ev)


CART_STATE_SQL = """WITH e AS (SELECT * FROM cart_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
l AS (SELECT user_id, max((event_time, event_id)) AS last FROM e WHERE action = 'empty' GROUP BY user_id)
SELECT e.user_id, e.product_id, CAST(sum(e.quantity) AS BIGINT) AS quantity FROM e LEFT JOIN l USING (user_id)
WHERE e.action = 'add' AND (l.last IS NULL OR (e.event_time, e.event_id) > l.last)
GROUP BY e.user_id, e.product_id HAVING sum(e.quantity) > 0"""


@job
def insert_cart_lines_checked(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of inserting every 'add' event into a keyed cart-line table; the inserted
    rows are written to the target table."""
    ev = read_table(spark, root, "cart_events", ["event_id", "user_id", "event_time", "action", "product_id", "quantity"])
    batch = ev.filter(F.col("action") == "add")
    cat = read_table(spark, root, "product_catalog", ["id"])
    out = M.insert_checked(batch, "event_id", ["product_id", "quantity"], cat, "id", "product_id")
    target = out_dir or new_output_dir(spark, "cart_lines")
    out.filter(F.col("status") == "inserted").drop("status").write.mode("append").parquet(target)
    return out.select("event_id", "product_id", "status")


INSERT_CART_LINES_CHECKED_SQL = """WITH b AS (SELECT * FROM cart_events WHERE action = 'add'),
n AS (SELECT event_id, count(*) AS n FROM b GROUP BY event_id)
SELECT b.event_id, b.product_id,
  CASE WHEN b.product_id IS NULL OR b.quantity IS NULL THEN 'null field' WHEN n.n > 1 THEN 'duplicate key'
       WHEN b.product_id NOT IN (SELECT id FROM product_catalog) THEN 'missing parent' ELSE 'inserted' END AS status
FROM b JOIN n USING (event_id)"""


@job
def match_ads_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Ads for the categories of each user's added products; users without any context
    category get two catalog products picked by hashing the user id and slot."""
    ev = read_table(spark, root, "cart_events", ["user_id", "action", "product_id"])
    cat = read_table(spark, root, "product_catalog", ["id", "categories"])
    prod_cat = cat.select("id", F.explode(F.array_distinct("categories")).alias("category"))
    adds = ev.filter(F.col("action") == "add").select("user_id", "product_id").distinct()
    context = (adds.join(prod_cat, adds.product_id == prod_cat.id).select("user_id", "category").distinct())
    ads = context.join(prod_cat.withColumnRenamed("id", "product_id"), "category").select(
        "user_id", "category", F.lit(None).cast("int").alias("slot"), "product_id")
    users = ev.select("user_id").distinct()
    lonely = users.join(context.select("user_id").distinct(), "user_id", "left_anti")
    positions = C.catalog_positions(cat.select("id"), F.col("id"))
    n = positions.agg(F.count(F.lit(1)).alias("__n"))
    picks = (lonely.select("user_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("slot"))
                   .join(F.broadcast(n), how="inner")
                   .withColumn("__pos", F.pmod(F.conv(F.substring(F.md5(F.concat(F.col("user_id"), F.lit(":"),
                                                                                  F.col("slot").cast("string"))), 1, 8),
                                                       16, 10).cast("long"), F.col("__n"))))
    fallback = picks.join(positions, "__pos").select(
        "user_id", F.lit(None).cast("string").alias("category"), F.col("slot").cast("int"), F.col("id").alias("product_id"))
    return ads.unionByName(fallback)


MATCH_ADS_WITH_FALLBACK_SQL = """WITH pc AS (SELECT id, unnest(list_distinct(categories)) AS category FROM product_catalog),
a AS (SELECT DISTINCT user_id, product_id FROM cart_events WHERE action = 'add'),
ctx AS (SELECT DISTINCT a.user_id, pc.category FROM a JOIN pc ON a.product_id = pc.id),
ads AS (SELECT ctx.user_id, ctx.category, CAST(NULL AS INTEGER) AS slot, pc.id AS product_id FROM ctx JOIN pc USING (category)),
lonely AS (SELECT DISTINCT user_id FROM cart_events WHERE user_id NOT IN (SELECT user_id FROM ctx)),
pos AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM product_catalog),
picks AS (SELECT user_id, s.slot FROM lonely, (SELECT unnest([1, 2]) AS slot) s)
SELECT * FROM ads
UNION ALL
SELECT picks.user_id, NULL, CAST(picks.slot AS INTEGER), pos.id FROM picks JOIN pos
  ON pos.p = CAST(('0x' || substr(md5(picks.user_id || ':' || CAST(picks.slot AS VARCHAR)), 1, 8)) AS UBIGINT) % pos.n"""


@job
def recommend_unseen(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``k`` catalog products per shopper that the shopper never ordered, chosen at
    random but repeatably for a seed.

    Users are never crossed with the whole catalog: the catalog is numbered in a
    seeded hash order, each user takes ``k + seen`` consecutive positions from a
    hashed offset (so at least ``k`` survive unless fewer unseen products exist),
    the seen ones are removed with an anti join, and the first ``k`` are kept.
    """
    orders = read_table(spark, root, "checkout_orders", ["user_id", "items"])
    cat = read_table(spark, root, "product_catalog", ["id"])
    seen = orders.select("user_id", F.inline("items")).select("user_id", "product_id").distinct()
    seen_known = seen.join(cat, seen.product_id == cat.id, "left_semi")
    users = orders.select("user_id").distinct()
    n_seen = seen_known.groupBy("user_id").agg(F.count(F.lit(1)).alias("__seen"))
    order_key = F.md5(F.concat(F.col("id"), F.lit(f":{seed}")))
    positions = C.catalog_positions(cat, order_key)
    n = positions.agg(F.count(F.lit(1)).alias("__n"))
    offset = F.conv(F.substring(F.md5(F.concat(F.col("user_id"), F.lit(f":{seed}"))), 1, 8), 16, 10).cast("long")
    span = F.least(F.lit(k) + F.coalesce(F.col("__seen"), F.lit(0)), F.col("__n"))
    cand = (users.join(n_seen, "user_id", "left").join(F.broadcast(n), how="inner")
                 .withColumn("__off", offset)
                 .select("user_id", "__n", "__off", F.explode(F.sequence(F.lit(0).cast("long"), span - 1)).alias("__i"))
                 .withColumn("__pos", F.pmod(F.col("__off") + F.col("__i"), F.col("__n"))))
    picked = cand.join(positions, "__pos").select("user_id", F.col("id").alias("product_id"), "__i")
    unseen = picked.join(seen, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("__i")
    return unseen.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).select("user_id", "product_id")


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return C.rates_table(read_table(spark, root, "currency_rates"))


@job
def convert_catalog_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog product priced in every supported currency, exactly, through euros."""
    cat = read_table(spark, root, "product_catalog", ["id", "price_usd"]).filter(F.col("price_usd").isNotNull())
    rates = _rates(spark, root)
    src = rates.select(F.col("currency_code").alias("__src"), F.col("rate_num").alias("__sn"), F.col("rate_den").alias("__sd"))
    priced = cat.join(src, F.col("price_usd.currency_code") == F.col("__src"))
    # Every product in every currency is the requested output.
    both = priced.join(rates, how="inner")
    nanos = C.convert_nanos(money.to_nanos(F.col("price_usd.units"), F.col("price_usd.nanos")),
                            F.col("__sn"), F.col("__sd"), F.col("rate_num"), F.col("rate_den"))
    out = both.select("id", "currency_code", nanos.alias("__n"))
    units, nn = money.split_units_nanos(F.col("__n"))
    return out.select("id", "currency_code", money.nanos_to_decimal(F.col("__n")).alias("amount"),
                      units.alias("units"), nn.alias("nanos"))


CONVERT_CATALOG_PRICES_SQL = """WITH r AS (SELECT currency_code, CAST(replace(units_per_euro, '.', '') AS HUGEINT) AS num,
   CAST(pow(10, length(coalesce(regexp_extract(units_per_euro, '\\.([0-9]*)$', 1), ''))) AS HUGEINT) AS den FROM currency_rates),
p AS (SELECT id, CAST(price_usd.units AS HUGEINT) * 1000000000 + price_usd.nanos AS n, price_usd.currency_code AS cc FROM product_catalog WHERE price_usd IS NOT NULL),
e AS (SELECT p.id, (2 * p.n * r.den + r.num) // (2 * r.num) AS eu FROM p JOIN r ON p.cc = r.currency_code),
t AS (SELECT e.id, r.currency_code, (e.eu * r.num) // r.den AS v FROM e, r)
SELECT id, currency_code, CAST(v AS DECIMAL(28,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS amount, CAST(trunc(v / 1000000000) AS BIGINT) AS units,
  CAST(v - trunc(v / 1000000000) * 1000000000 AS INTEGER) AS nanos FROM t"""


@job
def catalog_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact price totals per category and currency; invalid amounts are counted, not added."""
    cat = read_table(spark, root, "product_catalog", ["id", "price_usd", "categories"]).filter(F.col("price_usd").isNotNull())
    rows = cat.select(F.explode(F.array_distinct("categories")).alias("category"),
                      F.col("price_usd.currency_code").alias("currency_code"),
                      F.col("price_usd.units").alias("u"), F.col("price_usd.nanos").alias("n"))
    valid = money.is_valid_money(F.col("u"), F.col("n"))
    agg = rows.groupBy("category", "currency_code").agg(
        F.sum(F.when(valid, money.to_nanos(F.col("u"), F.col("n")))).alias("__t"),
        F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_invalid"))
    return agg.select("category", "currency_code", money.nanos_to_decimal(F.col("__t")).alias("total"), "n_valid", "n_invalid")


CATALOG_VALUE_BY_CATEGORY_SQL = """WITH r AS (SELECT unnest(list_distinct(categories)) AS category, price_usd.currency_code AS currency_code,
  price_usd.units AS u, price_usd.nanos AS n FROM product_catalog WHERE price_usd IS NOT NULL),
v AS (SELECT *, n BETWEEN -999999999 AND 999999999 AND NOT ((u > 0 AND n < 0) OR (u < 0 AND n > 0)) AS ok FROM r)
SELECT category, currency_code, CAST(sum(CASE WHEN ok THEN CAST(u AS HUGEINT) * 1000000000 + n END) AS DECIMAL(28,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS total,
  count(*) FILTER (WHERE ok) AS n_valid, count(*) FILTER (WHERE NOT ok) AS n_invalid FROM v GROUP BY ALL"""


CATALOG_FILE_SCHEMA = """products array<struct<id: string, name: string, description: string, picture: string,
  priceUsd: struct<currencyCode: string, units: bigint, nanos: int>, categories: array<string>>>"""


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from a JSON document that holds all products in one array; fails if it isn't valid."""
    price = F.when(F.col("priceUsd").isNotNull(), F.struct(F.col("priceUsd.currencyCode").alias("currency_code"), "priceUsd.units", "priceUsd.nanos"))
    return load_json_records(spark, path, CATALOG_FILE_SCHEMA, "products").select(
        "id", "name", "description", "picture", price.alias("price_usd"), "categories")


@job
def price_orders(spark: SparkSession, root: str) -> DataFrame:
    """Price each order in the shopper's currency: converted unit prices times quantities
    plus a flat converted shipping fee; orders that cannot be priced fail."""
    return _priced_orders(spark, root).drop("lines")


def _priced_orders(spark: SparkSession, root: str) -> DataFrame:
    """``price_orders`` with the ``lines`` of each order: product, quantity and unit cost.

    Order fields ride along the exploded items and come back with the per-order
    aggregate, so the orders are shuffled once (for de-duplication) and the lines
    once (for the aggregate). Without a rate for USD no shipping fee is known and every
    order fails.
    """
    o = _orders(spark, root, ["order_id", "user_id", "user_currency", "items"])
    cat = read_table(spark, root, "product_catalog", ["id", "price_usd"])
    rates = _rates(spark, root)
    dst = rates.select(F.col("currency_code").alias("__uc"), F.col("rate_num").alias("__dn"), F.col("rate_den").alias("__dd"))
    src = rates.select(F.col("currency_code").alias("__pc"), F.col("rate_num").alias("__sn"), F.col("rate_den").alias("__sd"))
    usd = rates.filter(F.col("currency_code") == "USD").select(F.col("rate_num").alias("__un"), F.col("rate_den").alias("__ud"))
    lines = o.select("order_id", "user_id", "user_currency", F.explode_outer("items").alias("it"))
    lines = (lines.join(dst, F.col("user_currency") == F.col("__uc"), "left")
                  .join(cat, F.col("it.product_id") == cat.id, "left")
                  .join(src, F.col("price_usd.currency_code") == F.col("__pc"), "left"))
    unit = C.convert_nanos(money.to_nanos(F.col("price_usd.units"), F.col("price_usd.nanos")),
                           F.col("__sn"), F.col("__sd"), F.col("__dn"), F.col("__dd"))
    amount = unit * F.col("it.quantity").cast("decimal(38,0)")
    item_bad = F.col("it").isNotNull() & (F.col("id").isNull() | F.col("price_usd").isNull() | F.col("__pc").isNull())
    agg = lines.groupBy("order_id").agg(
        F.first("user_id").alias("user_id"), F.first("user_currency").alias("currency"),
        F.first("__dn").alias("__dn"), F.first("__dd").alias("__dd"),
        F.sum(F.when(F.col("it").isNotNull(), amount)).alias("__items"),
        F.sum(F.coalesce(F.col("it.quantity"), F.lit(0)).cast("long")).alias("n_items"),
        F.max(item_bad.cast("int")).alias("__bad"),
        F.collect_list(F.when(F.col("it").isNotNull(), F.struct(
            "it.product_id", "it.quantity", money.nanos_to_decimal(unit).alias("unit_cost")))).alias("lines"))
    j = agg.join(usd, F.lit(True), "left")
    ship = C.convert_nanos(F.lit(SHIPPING_USD_NANOS).cast("decimal(38,0)"), F.col("__un"), F.col("__ud"),
                           F.col("__dn"), F.col("__dd"))
    failed = F.col("__dn").isNull() | F.col("__un").isNull() | (F.col("__bad") == 1)
    items_total = F.coalesce(F.col("__items"), F.lit(0).cast("decimal(38,0)"))
    return j.select(
        "order_id", "user_id", "currency", "n_items",
        F.when(~failed, money.nanos_to_decimal(items_total)).alias("items_total"),
        F.when(~failed, money.nanos_to_decimal(ship)).alias("shipping"),
        F.when(~failed, money.nanos_to_decimal(items_total + ship)).alias("total"),
        F.when(failed, "failed").otherwise("ok").alias("status"), "lines")


@job
def place_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Take every order through pricing, payment and shipping; the first step that fails ends it.

    Shipping needs an address. Written are the ``placed`` orders with items, unit costs,
    shipping cost and address, the ``failed`` ones with step and reason, for each shopper
    with a placed order an event that empties the cart (``cart_events``), and a message to
    the e-mail address of each placed order (``confirmations``). Card numbers appear nowhere.
    A tracking id follows from the order id, so a repeated run gives the same one.
    """
    priced = _priced_orders(spark, root).withColumnRenamed("status", "priced")
    screened = screen_payments(spark, root).select("order_id", F.col("result").alias("payment"))
    details = _orders(spark, root, ["order_id", "placed_at", "email", "address"])
    joined = priced.join(screened, "order_id").join(details, "order_id")
    step = (F.when(F.col("priced") == "failed", "pricing").when(F.col("payment") != "accepted", "payment")
            .when(F.col("address").isNull(), "shipping"))
    code = F.upper(F.substring(F.sha2(F.concat(F.lit("parcel "), "order_id").cast("binary"), 256), 1, 18))
    placed = F.col("failed_step").isNull()
    outcome = joined.withColumn("failed_step", step).select(
        "order_id", "user_id", "currency", F.when(placed, F.col("total")).alias("total"),
        F.when(placed, "placed").otherwise("failed").alias("status"), "failed_step",
        F.when(F.col("failed_step") == "payment", F.col("payment")).alias("reason"), F.when(placed, code).alias("tracking_id"),
        "lines", "shipping", "address", "email", "placed_at")
    base = out_dir or new_output_dir(spark, "placed_orders")
    outcome.write.mode("errorifexists").partitionBy("status").parquet(f"{base}/orders")
    orders = spark.read.parquet(f"{base}/orders")
    done, failed = orders.filter("status = 'placed'"), orders.filter("status = 'failed'")
    done.select("order_id", "user_id", "currency", "lines", "shipping", "total", "address", "tracking_id").write.parquet(f"{base}/placed")
    failed.select("order_id", "user_id", "failed_step", "reason").write.parquet(f"{base}/failed")
    (done.groupBy("user_id").agg(F.max("placed_at").alias("event_time")).withColumn("action", F.lit("empty"))
         .write.parquet(f"{base}/cart_events"))
    (done.select("email", F.to_json(F.struct("order_id", "tracking_id", "currency", F.col("total").cast("string").alias("total"),
                                             "address")).alias("message")).write.parquet(f"{base}/confirmations"))
    return orders.select("order_id", "user_id", "currency", "total", "status", "failed_step", "reason", "tracking_id")


@job
def screen_payments(spark: SparkSession, root: str, as_of: str = "2024-05-15") -> DataFrame:
    """Card screening result of every order with the brand and the last four digits."""
    y, m = int(as_of[:4]), int(as_of[5:7])
    return C.screen_payments(read_table(spark, root, "checkout_orders", ["order_id", "credit_card"]), y, m)


ORDER_EXPORT_SCHEMA = "order_id string, user_id string, placed_at timestamp, user_currency string, country string, n_items bigint"


@job
def export_order_shards(spark: SparkSession, root: str, currency: str = "USD", out_dir: str | None = None) -> DataFrame:
    """Six fields of the orders in one currency, written as two CSV shards with headers
    and read back."""
    o = read_table(spark, root, "checkout_orders", ["order_id", "user_id", "placed_at", "user_currency", "address", "items"])
    rows = o.filter(F.col("user_currency") == currency).select(
        "order_id", "user_id", "placed_at", "user_currency", F.col("address.country").alias("country"),
        _n_items().alias("n_items"))
    path = out_dir or new_output_dir(spark, "order_shards")
    export_csv_shards(rows, path, 2)
    return read_csv_typed(spark, path, ORDER_EXPORT_SCHEMA, exported=True)


EXPORT_ORDER_SHARDS_SQL = """SELECT order_id, user_id, placed_at, user_currency, address.country AS country,
  CAST(coalesce(list_sum([coalesce(i.quantity, 0) FOR i IN items]), 0) AS BIGINT) AS n_items FROM checkout_orders WHERE user_currency = 'USD'"""


SCREEN_PAYMENTS_SQL = r"""WITH o AS (SELECT * FROM checkout_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
c AS (SELECT order_id, regexp_replace(credit_card.credit_card_number, '[ \-]', '', 'g') AS num,
        credit_card.credit_card_expiration_year AS y, credit_card.credit_card_expiration_month AS m FROM o),
b AS (SELECT *, regexp_full_match(num, '[0-9]+') AS digits,
   CASE WHEN NOT regexp_full_match(num, '[0-9]+') THEN NULL
        WHEN num LIKE '4%' AND length(num) = 16 THEN 'visa'
        WHEN ((TRY_CAST(substr(num, 1, 2) AS INTEGER) BETWEEN 51 AND 55)
              OR (TRY_CAST(substr(num, 1, 4) AS INTEGER) BETWEEN 2221 AND 2720)) AND length(num) = 16 THEN 'mastercard'
        WHEN substr(num, 1, 2) IN ('34', '37') AND length(num) = 15 THEN 'amex'
        WHEN (num LIKE '6011%' OR substr(num, 1, 2) = '65') AND length(num) = 16 THEN 'discover' END AS brand FROM c),
l AS (SELECT *, CASE WHEN digits THEN list_sum(list_transform(range(length(num)), lambda i:
          CASE WHEN i % 2 = 1 THEN (CASE WHEN TRY_CAST(substr(reverse(num), i + 1, 1) AS INTEGER) * 2 > 9
                                         THEN TRY_CAST(substr(reverse(num), i + 1, 1) AS INTEGER) * 2 - 9
                                         ELSE TRY_CAST(substr(reverse(num), i + 1, 1) AS INTEGER) * 2 END)
               ELSE TRY_CAST(substr(reverse(num), i + 1, 1) AS INTEGER) END)) % 10 = 0 ELSE false END AS luhn FROM b)
SELECT order_id, brand, right(num, 4) AS last_four,
  CASE WHEN NOT digits OR brand IS NULL OR NOT luhn THEN 'invalid_number'
       WHEN brand NOT IN ('visa', 'mastercard') THEN 'unaccepted_brand'
       WHEN y * 12 + m < 2024 * 12 + 5 THEN 'expired' ELSE 'accepted' END AS result FROM l"""
