"""Site visit jobs: shard scans, samples, features, cross tabs and the purchase model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators import ml
from tidepool.operators.ordering import top_k
from tidepool.plans.registry import job
from tidepool.session import new_output_dir
from tidepool.sources.tables import read_table

CONTINENTS = ["Africa", "Americas", "Asia", "Europe", "Oceania"]
# Operating systems in the order that gives their ids (1-based).
OS_VOCABULARY = ["Windows", "Macintosh", "Android", "iOS", "Linux", "Chrome OS"]
VISIT_LINK = "https://shop.example.com/visit/"


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """The visit table."""
    return read_table(spark, root, "web_sessions")


@job
def scan_session_shards(spark: SparkSession, root: str, lo: str = "20240301", hi: str = "20240331") -> DataFrame:
    """Visits whose daily shard suffix lies in ``[lo, hi]`` (text comparison)."""
    df = read_table(spark, root, "web_sessions", ["visitId", "date", "fullVisitorId", "totals"])
    return df.filter(F.col("date").between(lo, hi)).select(
        "visitId", "date", "fullVisitorId", F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.transactions").alias("transactions"))


SCAN_SESSION_SHARDS_SQL = """SELECT visitId, date, fullVisitorId, totals.pageviews AS pageviews, totals.transactions AS transactions
FROM web_sessions WHERE date BETWEEN '20240301' AND '20240331'"""


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Repeatable sample: keep rows whose MD5 of ``key:seed`` maps below ``fraction``."""
    h = F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))
    return df.filter(u < F.lit(fraction))


@job
def sample_sessions(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable hash sample of about ``fraction`` of the visits."""
    return hash_sample(read_table(spark, root, "web_sessions", ["visitId"]), "visitId", fraction, seed)


SAMPLE_SESSIONS_SQL = """SELECT visitId FROM web_sessions
WHERE CAST(('0x' || substr(md5(CAST(visitId AS VARCHAR) || ':42'), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1"""


@job
def device_continent_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts by device category, one column per continent; absent pairs are null."""
    df = read_table(spark, root, "web_sessions", ["device", "geoNetwork"]).select(
        F.col("device.deviceCategory").alias("deviceCategory"), F.col("geoNetwork.continent").alias("continent"))
    return (df.filter(F.col("continent").isin(CONTINENTS))
              .groupBy("deviceCategory").pivot("continent", CONTINENTS).count())


DEVICE_CONTINENT_CROSSTAB_SQL = """SELECT device.deviceCategory AS deviceCategory,
  NULLIF(count(*) FILTER (WHERE geoNetwork.continent = 'Africa'), 0) AS Africa,
  NULLIF(count(*) FILTER (WHERE geoNetwork.continent = 'Americas'), 0) AS Americas,
  NULLIF(count(*) FILTER (WHERE geoNetwork.continent = 'Asia'), 0) AS Asia,
  NULLIF(count(*) FILTER (WHERE geoNetwork.continent = 'Europe'), 0) AS Europe,
  NULLIF(count(*) FILTER (WHERE geoNetwork.continent = 'Oceania'), 0) AS Oceania
FROM web_sessions WHERE geoNetwork.continent IN ('Africa', 'Americas', 'Asia', 'Europe', 'Oceania')
GROUP BY device.deviceCategory"""


@job
def most_viewed_visits(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty visits with the most page views, with a link to each."""
    df = read_table(spark, root, "web_sessions", ["visitId", "visitStartTime", "totals"]).select(
        "visitId", "visitStartTime", F.col("totals.pageviews").alias("pageviews"))
    order = [F.col("pageviews").desc_nulls_last(), F.col("visitStartTime").asc(), F.col("visitId").asc()]
    top = top_k(df, order, k, "rank")
    return top.select("rank", "visitId", "pageviews",
                      F.concat(F.lit(VISIT_LINK), F.col("visitId").cast("string")).alias("link"))


MOST_VIEWED_VISITS_SQL = """SELECT CAST(row_number() OVER (ORDER BY totals.pageviews DESC NULLS LAST, visitStartTime, visitId) AS INTEGER) AS rank,
  visitId, totals.pageviews AS pageviews, 'https://shop.example.com/visit/' || CAST(visitId AS VARCHAR) AS link
FROM web_sessions ORDER BY rank LIMIT 20"""


def flatten_features(df: DataFrame, *carried: str) -> DataFrame:
    """Nested visit records to model features with defaults and the purchase label.

    Columns named in ``carried`` pass through unchanged.
    """
    return df.select(
        "visitId", "date", *carried,
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).alias("pageviews"),
        F.when(F.col("totals.transactions").isNotNull(), 1).otherwise(0).alias("label"))


@job
def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Visit records flattened to model features with defaults and the purchase label."""
    return flatten_features(read_table(spark, root, "web_sessions", ["visitId", "date", "device", "geoNetwork", "totals"]))


SESSION_FEATURES_SQL = """SELECT visitId, date, coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
  coalesce(geoNetwork.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews,
  CASE WHEN totals.transactions IS NOT NULL THEN 1 ELSE 0 END AS label FROM web_sessions"""


def encode_categories(df: DataFrame, col: str, vocabulary: list[str]) -> tuple[DataFrame, DataFrame]:
    """Ids from 1 by position in ``vocabulary`` (0 when absent or null), one-hot arrays,
    and a report of every value outside the list with its count."""
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    os_id = F.coalesce(F.array_position(vocab, F.col(col)), F.lit(0)).cast("int")
    enc = df.withColumn("os_id", os_id).withColumn(
        "onehot", F.transform(F.sequence(F.lit(1), F.lit(len(vocabulary))),
                              lambda i: F.when(i == F.col("os_id"), 1).otherwise(0)))
    unknown = enc.filter(F.col("os_id") == 0).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return enc, unknown


@job
def encode_operating_systems(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Operating system ids and one-hot vectors per visit; values outside the list are
    written with their counts as a report."""
    df = read_table(spark, root, "web_sessions", ["visitId", "device"]).select(
        "visitId", F.col("device.operatingSystem").alias("operatingSystem"))
    enc, unknown = encode_categories(df, "operatingSystem", OS_VOCABULARY)
    unknown.write.mode("errorifexists").parquet(report_dir or new_output_dir(spark, "unknown_operating_systems"))
    return enc.select("visitId", "os_id", "onehot")


ENCODE_CATEGORIES_SQL = """SELECT visitId, CAST(coalesce(list_position(['Windows', 'Macintosh', 'Android', 'iOS', 'Linux', 'Chrome OS'], device.operatingSystem), 0) AS INTEGER) AS os_id,
  [CASE WHEN coalesce(list_position(['Windows', 'Macintosh', 'Android', 'iOS', 'Linux', 'Chrome OS'], device.operatingSystem), 0) = i THEN 1 ELSE 0 END FOR i IN range(1, 7)] AS onehot
FROM web_sessions"""


@job
def scale_min_max(spark: SparkSession, root: str, fit_lo: str = "20240101", fit_hi: str = "20240430") -> DataFrame:
    """Min-max scaling fitted on the training dates and applied to every visit."""
    df = read_table(spark, root, "web_sessions", ["visitId", "date", "totals"]).select(
        "visitId", "date", F.col("totals.pageviews").cast("double").alias("pv"),
        F.col("totals.timeOnSite").cast("double").alias("tos"))
    stats = (df.filter(F.col("date").between(fit_lo, fit_hi))
               .agg(F.min("pv").alias("pv_lo"), F.max("pv").alias("pv_hi"),
                    F.min("tos").alias("tos_lo"), F.max("tos").alias("tos_hi"))
               .withColumn("__one", F.lit(1)))

    def scaled(x, lo, hi):
        return F.when(F.col(x).isNull(), F.lit(None).cast("double")).when(
            F.col(hi) == F.col(lo), F.lit(0.5)).otherwise((F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo)))

    # The statistics are one row, so broadcasting them is bounded.
    j = df.withColumn("__one", F.lit(1)).join(F.broadcast(stats), "__one")
    return j.select("visitId", scaled("pv", "pv_lo", "pv_hi").alias("pageviews_scaled"),
                    scaled("tos", "tos_lo", "tos_hi").alias("time_on_site_scaled"))


SCALE_MIN_MAX_SQL = """WITH s AS (SELECT min(totals.pageviews) AS plo, max(totals.pageviews) AS phi, min(totals.timeOnSite) AS tlo,
  max(totals.timeOnSite) AS thi FROM web_sessions WHERE date BETWEEN '20240101' AND '20240430')
SELECT visitId,
  CASE WHEN totals.pageviews IS NULL THEN NULL WHEN phi = plo THEN 0.5 ELSE (totals.pageviews - plo) / (phi - plo) END AS pageviews_scaled,
  CASE WHEN totals.timeOnSite IS NULL THEN NULL WHEN thi = tlo THEN 0.5 ELSE (totals.timeOnSite - tlo) / (thi - tlo) END AS time_on_site_scaled
FROM web_sessions, s"""


# ---------------------------------------------------------------------------
# Purchase model

CAT_FEATURES = ["os_cat", "country_cat"]
NUM_FEATURES = ["pageviews_d", "is_mobile_d"]


def _model_input(df: DataFrame, *carried: str) -> DataFrame:
    f = flatten_features(df, *carried).withColumn("pageviews_d", F.col("pageviews").cast("double")).withColumn(
        "is_mobile_d", F.coalesce(F.col("is_mobile").cast("double"), F.lit(0.0)))
    # ML attribute names cannot be empty, so an empty text value gets a visible stand-in.
    for c in ("os", "country"):
        f = f.withColumn(f"{c}_cat", F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)))
    return f.withColumn("label_d", F.col("label").cast("double"))


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_sessions", ["visitId", "fullVisitorId", "date", "device", "geoNetwork", "totals"])


def fit_purchase_model(train: DataFrame, estimator=None):
    est = estimator or LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.01)
    return Pipeline(stages=ml.categorical_pipeline(CAT_FEATURES, NUM_FEATURES) + [est]).fit(train)


def score_visits(model, rows: DataFrame) -> DataFrame:
    p = ml.positive_probability("probability")
    return (model.transform(rows).withColumn("purchase_probability", p)
                 .withColumn("predicted_label", F.when(F.col("purchase_probability") > 0.5, 1).otherwise(0)))


@job
def train_purchase_model(spark: SparkSession, root: str, model_dir: str | None = None,
                         train_range=("20240101", "20240430"), score_range=("20240501", "20240630")) -> DataFrame:
    """Logistic purchase classifier trained on early visits, scoring the later ones."""
    data = _model_input(_visits(spark, root), "fullVisitorId")
    train = data.filter(F.col("date").between(*train_range)).cache()
    model = fit_purchase_model(train)
    model.write().save(model_dir or new_output_dir(spark, "purchase_model"))
    train.unpersist()
    scored = score_visits(model, data.filter(F.col("date").between(*score_range)))
    return scored.select("visitId", "fullVisitorId", "country", "label", "predicted_label", "purchase_probability")


@job
def evaluate_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics of the purchase model on the later visits, with a verbal AUC grade."""
    m = ml.binary_metrics(train_purchase_model(spark, root).cache())
    return m.withColumn("grade", ml.auc_grade(F.col("roc_auc")))


@job
def top_predicted_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten countries with the most predicted purchases among the scored visits."""
    scored = train_purchase_model(spark, root)
    agg = scored.groupBy("country").agg(F.sum("predicted_label").cast("long").alias("predicted_purchases"),
                                        F.count(F.lit(1)).alias("visits"))
    return agg.orderBy(F.col("predicted_purchases").desc(), F.col("country").asc()).limit(k)


@job
def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Training loss per iteration of the purchase model, then its log loss on held-out visits."""
    visits = _visits(spark, root)
    data = _model_input(visits)
    train = data.filter(F.col("date").between("20240101", "20240430"))
    model = fit_purchase_model(train)
    history = list(model.stages[-1].summary.objectiveHistory)
    hist = spark.createDataFrame([(i, "train", float(v)) for i, v in enumerate(history)],
                                 "iteration int, kind string, loss double")
    scored = score_visits(model, data.filter(F.col("date").between("20240501", "20240630")))
    hold = ml.binary_metrics(scored.withColumnRenamed("label", "label")).select(
        F.lit(len(history) - 1).alias("iteration"), F.lit("holdout").alias("kind"), F.col("log_loss").alias("loss"))
    return hist.unionByName(hold)


@job
def select_purchase_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train four classifier families on early visits, keep the best by validation AUC."""
    visits = _visits(spark, root)
    data = _model_input(visits)
    train = data.filter(F.col("date").between("20240101", "20240331")).cache()
    valid = data.filter(F.col("date").between("20240401", "20240430")).cache()
    families = {
        "decision_tree": DecisionTreeClassifier(featuresCol="features", labelCol="label_d", seed=42),
        "gradient_boosted_trees": GBTClassifier(featuresCol="features", labelCol="label_d", seed=42),
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="label_d"),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label_d", seed=42),
    }
    results, models = [], {}
    for name, est in families.items():
        model = fit_purchase_model(train, est)
        models[name] = model
        auc = ml.binary_metrics(score_visits(model, valid)).select("roc_auc").first()[0]
        results.append((name, float(auc) if auc is not None else None))
    best = sorted(results, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))[0][0]
    models[best].write().save(model_dir or new_output_dir(spark, "purchase_model_search"))
    train.unpersist()
    valid.unpersist()
    return spark.createDataFrame([(n, a, n == best) for n, a in results], "family string, val_auc double, chosen boolean")
