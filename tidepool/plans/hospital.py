"""Hospital census jobs: bed shares, weekly intensive-care shares and recent change.

Rows of ``hospital_daily`` merge per (fips, date), each measure taking its maximum,
with NaN read as missing first (Spark orders NaN above every number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.functions.dates import sunday_week_start
from tidepool.functions.numeric import nan_to_null, round_half_even, safe_ratio
from tidepool.operators import panel as P
from tidepool.plans.registry import job
from tidepool.sources.tables import read_table

MEASURES = ["hospitalized_covid", "all_hospital_beds", "icu_covid", "all_icu_beds"]

MERGED_CTE = """merged AS (
  SELECT fips, date,
    max(CASE WHEN isnan(hospitalized_covid) THEN NULL ELSE hospitalized_covid END) AS hospitalized_covid,
    max(CASE WHEN isnan(all_hospital_beds) THEN NULL ELSE all_hospital_beds END) AS all_hospital_beds,
    max(CASE WHEN isnan(icu_covid) THEN NULL ELSE icu_covid END) AS icu_covid,
    max(CASE WHEN isnan(all_icu_beds) THEN NULL ELSE all_icu_beds END) AS all_icu_beds
  FROM hospital_daily GROUP BY fips, date)"""


def merged_hospital(spark: SparkSession, root: str, measures: list[str] | None = None) -> DataFrame:
    """Hospital rows merged per county and day, each measure at its maximum, NaN as missing."""
    ms = measures or MEASURES
    raw = read_table(spark, root, "hospital_daily", ["fips", "date", *ms])
    # Partition by county once: the merge and the per-county windows share it.
    return raw.repartition("fips").groupBy("fips", "date").agg(*[F.max(nan_to_null(m)).alias(m) for m in ms])


@job
def hospital_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Daily bed and intensive-care shares with strict 3- and 7-row trailing means."""
    m = merged_hospital(spark, root)
    df = m.select("fips", "date",
                  safe_ratio(F.col("hospitalized_covid"), F.col("all_hospital_beds")).alias("bed_share"),
                  safe_ratio(F.col("icu_covid"), F.col("all_icu_beds")).alias("icu_share"))
    return df.select("*", P.rolling_mean("bed_share", "fips", 3).alias("bed_share_avg3"),
                     P.rolling_mean("bed_share", "fips", 7).alias("bed_share_avg7"))


HOSPITAL_UTILIZATION_SQL = f"""WITH {MERGED_CTE},
s AS (SELECT fips, date, hospitalized_covid / NULLIF(all_hospital_beds, 0) AS bed_share,
        icu_covid / NULLIF(all_icu_beds, 0) AS icu_share FROM merged)
SELECT fips, date, bed_share, icu_share,
  CASE WHEN count(bed_share) OVER (PARTITION BY fips ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN avg(bed_share) OVER (PARTITION BY fips ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS bed_share_avg3,
  CASE WHEN count(bed_share) OVER (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(bed_share) OVER (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS bed_share_avg7
FROM s"""


@job
def weekly_icu_share(spark: SparkSession, root: str) -> DataFrame:
    """Intensive-care share per county and complete Sunday-to-Saturday week."""
    m = merged_hospital(spark, root, ["icu_covid", "all_icu_beds"])
    wk = (m.groupBy("fips", sunday_week_start("date").alias("week_start"))
           .agg(F.count(F.lit(1)).alias("n_days"), F.sum("icu_covid").alias("icu_covid"),
                F.sum("all_icu_beds").alias("all_icu_beds")))
    return (wk.filter(F.col("n_days") == 7)
              .withColumn("share", safe_ratio(F.col("icu_covid"), F.col("all_icu_beds"))))


WEEKLY_ICU_SHARE_SQL = f"""WITH {MERGED_CTE}
SELECT fips, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, count(*) AS n_days,
  sum(icu_covid) AS icu_covid, sum(all_icu_beds) AS all_icu_beds, sum(icu_covid) / NULLIF(sum(all_icu_beds), 0) AS share
FROM merged GROUP BY ALL HAVING count(*) = 7"""


@job
def recent_weeks_icu_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of the latest complete week, and pooled with the week before when complete."""
    wk = weekly_icu_share(spark, root)
    w = Window.partitionBy("fips")
    latest = wk.withColumn("latest_week", F.max("week_start").over(w)).filter(
        F.col("week_start") >= F.date_sub("latest_week", 7))
    agg = latest.groupBy("fips", "latest_week").agg(
        F.max(F.when(F.col("week_start") == F.col("latest_week"), F.struct("icu_covid", "all_icu_beds"))).alias("w1"),
        F.max(F.when(F.col("week_start") == F.date_sub("latest_week", 7), F.struct("icu_covid", "all_icu_beds"))).alias("w0"))

    def pooled(field):
        a, b = F.col(f"w1.{field}"), F.col(f"w0.{field}")
        return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))

    share_2w = F.when(F.col("w0").isNotNull(), safe_ratio(pooled("icu_covid"), pooled("all_icu_beds")))
    return agg.select("fips", "latest_week",
                      round_half_even(safe_ratio(F.col("w1.icu_covid"), F.col("w1.all_icu_beds")), 2).alias("share_1w"),
                      round_half_even(share_2w, 2).alias("share_2w"))


RECENT_WEEKS_ICU_SHARE_SQL = f"""WITH wk AS ({WEEKLY_ICU_SHARE_SQL}),
l AS (SELECT fips, max(week_start) AS latest_week FROM wk GROUP BY fips)
SELECT l.fips, l.latest_week,
  round_even(a.icu_covid / NULLIF(a.all_icu_beds, 0) * 100, 0) / 100 AS share_1w,
  CASE WHEN b.fips IS NOT NULL THEN round_even(
     (CASE WHEN a.icu_covid IS NULL AND b.icu_covid IS NULL THEN NULL ELSE coalesce(a.icu_covid, 0) + coalesce(b.icu_covid, 0) END)
     / NULLIF(CASE WHEN a.all_icu_beds IS NULL AND b.all_icu_beds IS NULL THEN NULL ELSE coalesce(a.all_icu_beds, 0) + coalesce(b.all_icu_beds, 0) END, 0)
     * 100, 0) / 100 END AS share_2w
FROM l JOIN wk a ON a.fips = l.fips AND a.week_start = l.latest_week
LEFT JOIN wk b ON b.fips = l.fips AND b.week_start = l.latest_week - 7"""


@job
def hospital_pct_change(spark: SparkSession, root: str, as_of: str = "2021-03-01", days: int = 8,
                        measure: str = "hospitalized_covid") -> DataFrame:
    """Mean daily relative change in hospitalized patients (or another measure) over the latest ``days`` days,
    ending the day before ``as_of``, or a day earlier when the feed is one day late."""
    m = merged_hospital(spark, root, [measure])
    a = F.lit(as_of).cast("date")
    prev = F.max(measure).over(
        Window.partitionBy("fips").orderBy(F.unix_date("date")).rangeBetween(-1, -1))
    latest = F.max("date").over(Window.partitionBy("fips"))
    df = m.withColumn("h_prev", prev).withColumn("latest", latest)
    end = (F.when(F.col("latest") >= F.date_sub(a, 1), F.date_sub(a, 1))
            .when(F.col("latest") == F.date_sub(a, 2), F.date_sub(a, 2)))
    change = F.try_divide(F.col(measure) - F.col("h_prev"),
                          F.when(F.col("h_prev") != 0, F.col("h_prev")))
    df = df.withColumn("end_date", end)
    in_range = (F.col("date") >= F.date_sub("end_date", days - 1)) & (F.col("date") <= F.col("end_date"))
    out = df.groupBy("fips").agg(F.max("end_date").alias("end_date"),
                                 F.avg(F.when(in_range, change)).alias("m"))
    return out.select("fips", "end_date", round_half_even(F.col("m"), 2).alias("mean_pct_change"))


HOSPITAL_PCT_CHANGE_SQL = f"""WITH {MERGED_CTE},
l AS (SELECT fips, max(date) AS latest FROM merged GROUP BY fips),
e AS (SELECT fips, CASE WHEN latest >= DATE '2021-03-01' - 1 THEN DATE '2021-03-01' - 1
                        WHEN latest = DATE '2021-03-01' - 2 THEN DATE '2021-03-01' - 2 END AS end_date FROM l),
c AS (SELECT m.fips, (m.hospitalized_covid - p.hospitalized_covid) / NULLIF(p.hospitalized_covid, 0) AS change
      FROM merged m JOIN e ON m.fips = e.fips AND m.date BETWEEN e.end_date - 7 AND e.end_date
      LEFT JOIN merged p ON p.fips = m.fips AND p.date = m.date - 1)
SELECT e.fips, CAST(e.end_date AS DATE) AS end_date, round_even(avg(c.change) * 100, 0) / 100 AS mean_pct_change
FROM e LEFT JOIN c ON c.fips = e.fips GROUP BY e.fips, e.end_date"""
