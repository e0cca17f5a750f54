"""County case panel jobs: indicator panels, state and metro roll-ups, ranks and tiers.

All jobs start from the clean panel: rows of ``county_daily`` with a county code,
where repeated (fips, date) rows merge into one taking each column's maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.functions.dates import sunday_week_start
from tidepool.functions.numeric import round_half_even, safe_ratio
from tidepool.operators import panel as P
from tidepool.operators.joins import join_validated, update_from
from tidepool.operators.ordering import global_dense_rank
from tidepool.plans import hospital as H
from tidepool.plans.registry import job
from tidepool.sources.tables import read_table

PANEL_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths", "new_cases", "new_deaths"]

CLEAN_PANEL_CTE = """clean AS (
  SELECT fips, date, max(county) AS county, max(state) AS state, max(cases) AS cases,
         max(deaths) AS deaths, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths
  FROM county_daily WHERE fips IS NOT NULL GROUP BY fips, date)"""


def clean_panel(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
                before: str | None = None) -> DataFrame:
    """The clean county panel, optionally only dates before ``before`` (pushed to the scan)."""
    cols = list(columns or PANEL_COLUMNS)
    raw = read_table(spark, root, "county_daily", cols)
    if before:
        raw = raw.filter(F.col("date") < F.lit(before).cast("date"))
    return P.clean_county_panel(raw)


def crosswalk(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The county crosswalk, optionally only some columns."""
    return read_table(spark, root, "county_crosswalk", list(columns) if columns else None)


# ---------------------------------------------------------------------------
# Indicator panel (the flagship job)


def indicator_panel(panel: DataFrame, population: DataFrame, start: str, as_of: str) -> DataFrame:
    """Population join, daily differences, strict 7-row means and doubling time over the
    full history, then the date cut and per-capita cutoffs."""
    joined = join_validated(panel, population.select("county_fips", "county_pop"), "fips", "county_fips")
    w = P.entity_window("fips")
    df = (joined.drop("county_fips")
                .withColumn("daily_cases", F.col("cases") - F.lag("cases").over(w))
                .withColumn("cases_avg7", P.rolling_mean("cases", "fips"))
                .withColumn("daily_avg7", P.rolling_mean("daily_cases", "fips")))
    df = P.doubling_time(df, "cases", "fips")
    df = df.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(as_of).cast("date")))
    return df.select(
        "fips", "date", "county", "state", "county_pop", "cases", "deaths", "daily_cases",
        "cases_avg7", "daily_avg7", "doubling_time",
        P.per_capita("cases", "county_pop").alias("cases_per_100k"),
        P.tier_cutoff("county_pop", 1.0).alias("cut1"),
        P.tier_cutoff("county_pop", 4.0).alias("cut4"),
        P.tier_cutoff("county_pop", 7.0).alias("cut7"),
    )


@job
def county_indicator_panel(spark: SparkSession, root: str, start: str = "2020-06-01",
                           as_of: str = "2021-03-01") -> DataFrame:
    """Daily per-county indicators for ``start <= date < as_of``, all counties in one plan."""
    panel = clean_panel(spark, root, ["date", "county", "state", "fips", "cases", "deaths"], before=as_of)
    return indicator_panel(panel, crosswalk(spark, root), start, as_of)


COUNTY_INDICATOR_PANEL_SQL = f"""WITH {CLEAN_PANEL_CTE},
j AS (SELECT c.*, x.county_pop FROM clean c JOIN county_crosswalk x ON c.fips = x.county_fips
      WHERE c.date < DATE '2021-03-01'),
d AS (SELECT *, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS daily_cases FROM j),
m AS (SELECT *,
   CASE WHEN count(cases) OVER w7 = 7 THEN avg(cases) OVER w7 END AS cases_avg7,
   CASE WHEN count(daily_cases) OVER w7 = 7 THEN avg(daily_cases) OVER w7 END AS daily_avg7,
   CASE WHEN cases >= 100 THEN cases / lag(cases, 6) OVER (PARTITION BY fips, cases >= 100 ORDER BY date) END AS ratio
  FROM d WINDOW w7 AS (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT fips, date, county, state, county_pop, cases, deaths, daily_cases, cases_avg7, daily_avg7,
  CASE WHEN ratio > 0 AND ratio <> 1 THEN 6 * ln(2) / ln(ratio) END AS doubling_time,
  cases * 100000.0 / county_pop AS cases_per_100k,
  round_even(1.0 * county_pop / 100000.0 * 100, 0) / 100 AS cut1,
  round_even(4.0 * county_pop / 100000.0 * 100, 0) / 100 AS cut4,
  round_even(7.0 * county_pop / 100000.0 * 100, 0) / 100 AS cut7
FROM m WHERE date >= DATE '2020-06-01'"""


@job
def latest_severity(spark: SparkSession, root: str, start: str = "2020-06-01",
                    as_of: str = "2021-03-01") -> DataFrame:
    """Each county's latest panel row: 7-day mean of new cases against its top cutoff."""
    panel = county_indicator_panel(spark, root, start, as_of)
    latest = (panel.groupBy("fips")
                   .agg(F.max_by(F.struct("date", "daily_avg7", "cut7"), "date").alias("r"))
                   .select("fips", "r.date", "r.daily_avg7", "r.cut7"))
    sev = round_half_even(F.try_divide(F.col("daily_avg7"), F.when(F.col("cut7") != 0, F.col("cut7"))), 1)
    return latest.withColumn("severity", sev)


LATEST_SEVERITY_SQL = f"""WITH p AS ({COUNTY_INDICATOR_PANEL_SQL}),
l AS (SELECT fips, max(date) AS date FROM p GROUP BY fips)
SELECT p.fips, p.date, p.daily_avg7, p.cut7,
  CASE WHEN p.cut7 <> 0 THEN round_even(p.daily_avg7 / p.cut7 * 10, 0) / 10 END AS severity
FROM p JOIN l USING (fips, date)"""


@job
def week_over_week(spark: SparkSession, root: str, start: str = "2020-06-01", as_of: str = "2021-03-01") -> DataFrame:
    """7-day mean of new cases the day before ``as_of`` against a week earlier."""
    panel = county_indicator_panel(spark, root, start, as_of)
    d_now = F.date_sub(F.lit(as_of).cast("date"), 1)
    d_before = F.date_sub(F.lit(as_of).cast("date"), 8)
    out = panel.groupBy("fips").agg(
        F.max(F.when(F.col("date") == d_now, F.col("daily_avg7"))).alias("value_now"),
        F.max(F.when(F.col("date") == d_before, F.col("daily_avg7"))).alias("value_before"))
    pct = F.when((F.col("value_now") > 10) & (F.col("value_before") > 10),
                 round_half_even((F.col("value_now") - F.col("value_before")) * 100 / F.col("value_before"), 1))
    return out.withColumn("pct_change", pct)


@job
def reopening_tiers(spark: SparkSession, root: str, as_of: str = "2021-03-01") -> DataFrame:
    """Case rate per 100,000 for each of the three weeks before ``as_of`` and its tier."""
    panel = clean_panel(spark, root, ["date", "fips", "cases"])
    joined = join_validated(panel, crosswalk(spark, root, ["county_fips", "county_pop"]), "fips", "county_fips")
    d = joined.filter(F.col("date") < F.lit(as_of).cast("date")).withColumn("daily", P.daily_delta("cases", "fips"))
    a = F.lit(as_of).cast("date")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_sub(a, 7 * p).alias("period_start"))
                        for p in (1, 2, 3)])
    counties = joined.select("fips", "county_pop").distinct()
    grid = counties.select("fips", "county_pop", F.inline(periods))
    recent = d.filter(F.col("date") >= F.date_sub(a, 21)).select("fips", "date", "daily")
    agg = (grid.join(recent, (grid.fips == recent.fips) & (recent.date >= grid.period_start)
                     & (recent.date <= F.date_add(grid.period_start, 6)), "left")
               .groupBy(grid.fips, "county_pop", "period", "period_start")
               .agg(F.avg("daily").alias("mean_daily")))
    rate = round_half_even(P.per_capita("mean_daily", "county_pop"), 2)
    return (agg.withColumn("case_rate", rate)
               .select("fips", "period", "period_start", "case_rate", P.assign_tier(F.col("case_rate")).alias("tier")))


REOPENING_TIERS_SQL = f"""WITH {CLEAN_PANEL_CTE},
j AS (SELECT c.fips, c.date, c.cases, x.county_pop FROM clean c JOIN county_crosswalk x ON c.fips = x.county_fips),
d AS (SELECT *, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS daily FROM j WHERE date < DATE '2021-03-01'),
g AS (SELECT DISTINCT fips, county_pop, p.period, DATE '2021-03-01' - CAST(7 * p.period AS INTEGER) AS period_start
      FROM j, (SELECT unnest([1, 2, 3]) AS period) p),
a AS (SELECT g.fips, g.county_pop, g.period, g.period_start, avg(d.daily) AS m
      FROM g LEFT JOIN d ON d.fips = g.fips AND d.date >= g.period_start AND d.date <= g.period_start + 6
      GROUP BY ALL),
r AS (SELECT fips, period, period_start, round_even(m * 100000.0 / county_pop * 100, 0) / 100 AS case_rate FROM a)
SELECT fips, period, CAST(period_start AS DATE) AS period_start, case_rate,
  CASE WHEN case_rate IS NULL THEN NULL WHEN case_rate < 1 THEN 1 WHEN case_rate < 4 THEN 2
       WHEN case_rate <= 7 THEN 3 ELSE 4 END AS tier FROM r"""


@job
def declining_days(spark: SparkSession, root: str, as_of: str = "2021-03-01", measure: str = "cases") -> DataFrame:
    """How many of the last fourteen day-to-day changes in the 7-day mean of new cases (or deaths) fell."""
    panel = clean_panel(spark, root, ["date", "fips", measure], before=as_of)
    a = F.lit(as_of).cast("date")
    d = (panel.withColumn("daily", P.daily_delta(measure, "fips"))
              .withColumn("avg7", P.rolling_mean("daily", "fips"))
              .filter(F.col("date") >= F.date_sub(a, 15)))
    ch = d.withColumn("change", F.col("avg7") - F.lag("avg7").over(P.entity_window("fips")))
    return ch.groupBy("fips").agg(F.count_if(F.col("change") < 0).alias("declining_days"),
                                  F.count("change").alias("n_changes"))


DECLINING_DAYS_SQL = f"""WITH {CLEAN_PANEL_CTE},
d AS (SELECT fips, date, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS daily
      FROM clean WHERE date < DATE '2021-03-01'),
m AS (SELECT fips, date, CASE WHEN count(daily) OVER w = 7 THEN avg(daily) OVER w END AS avg7
      FROM d WINDOW w AS (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
k AS (SELECT fips, avg7 - lag(avg7) OVER (PARTITION BY fips ORDER BY date) AS change
      FROM m WHERE date >= DATE '2021-03-01' - 15)
SELECT fips, count(*) FILTER (WHERE change < 0) AS declining_days, count(change) AS n_changes FROM k GROUP BY fips"""


# ---------------------------------------------------------------------------
# Scans and simple county reports


@job
def scan_case_window(spark: SparkSession, root: str, start: str = "2020-09-01",
                     as_of: str = "2020-10-01") -> DataFrame:
    """Rows exactly as published for ``start <= date < as_of``; the range and the five
    columns reach the Parquet scan."""
    df = read_table(spark, root, "county_daily", ["date", "fips", "county", "cases", "deaths"])
    return df.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(as_of).cast("date")))


SCAN_CASE_WINDOW_SQL = """SELECT date, fips, county, cases, deaths FROM county_daily
WHERE date >= DATE '2020-09-01' AND date < DATE '2020-10-01'"""


@job
def first_crossing(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """First date on which each county's cumulative cases exceeded ``threshold``."""
    df = read_table(spark, root, "county_daily", ["fips", "date", "cases"])
    return (df.filter(F.col("fips").isNotNull() & (F.col("cases") > threshold))
              .groupBy("fips").agg(F.min("date").alias("first_date")))


FIRST_CROSSING_SQL = """SELECT fips, min(date) AS first_date FROM county_daily
WHERE fips IS NOT NULL AND cases > 1000 GROUP BY fips"""


@job
def last_seven_rows(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """The latest seven reported rows of every county."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    return P.last_n_rows(panel, "fips", n).select("fips", "date", "cases", "deaths")


LAST_SEVEN_ROWS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT fips, date, cases, deaths FROM clean
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY date DESC) <= 7"""


@job
def keep_active_counties(spark: SparkSession, root: str, as_of: str = "2021-03-01") -> DataFrame:
    """Whole history of the counties that reported in the 8 days before ``as_of``."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    return P.keep_active(panel, "fips", as_of, 8).select("fips", "date", "cases", "deaths")


KEEP_ACTIVE_COUNTIES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT fips, date, cases, deaths FROM clean
QUALIFY max(date) OVER (PARTITION BY fips) >= DATE '2021-03-01' - 8"""


@job
def unpivot_case_measures(spark: SparkSession, root: str) -> DataFrame:
    """Long form of the clean panel: one row per county, date and measure, nulls kept."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths", "new_cases", "new_deaths"])
    return panel.unpivot(["fips", "date"], ["cases", "deaths", "new_cases", "new_deaths"], "type", "num")


UNPIVOT_CASE_MEASURES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT fips, date, type, num FROM clean
UNPIVOT INCLUDE NULLS (num FOR type IN (cases, deaths, new_cases, new_deaths))"""


@job
def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Change against the previous calendar day; null after a missing day.

    A range frame of exactly one day on the day number finds the previous
    calendar day without a self-join.
    """
    panel = clean_panel(spark, root, ["date", "fips", "cases"])
    w = Window.partitionBy("fips").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    prev = F.max("cases").over(w)
    return (panel.withColumn("prev_cases", prev)
                 .select("fips", "date", "cases", "prev_cases", (F.col("cases") - F.col("prev_cases")).alias("change")))


DAY_OVER_DAY_CHANGE_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT c.fips, c.date, c.cases, p.cases AS prev_cases, c.cases - p.cases AS change
FROM clean c LEFT JOIN clean p ON p.fips = c.fips AND p.date = c.date - 1"""


@job
def fill_case_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each county's missing days filled on a straight line between the neighbouring reports."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    return P.interpolate_gaps(panel, "fips", ["cases", "deaths"])


FILL_CASE_GAPS_SQL = f"""WITH {CLEAN_PANEL_CTE},
a AS (SELECT fips, date AS da, cases AS ca, deaths AS xa,
        lead(date) OVER w AS db, lead(cases) OVER w AS cb, lead(deaths) OVER w AS xb
      FROM clean WINDOW w AS (PARTITION BY fips ORDER BY date)),
g AS (SELECT *, CAST(db - da AS BIGINT) AS gap FROM a WHERE db - da > 1),
k AS (SELECT g.*, unnest(range(1, gap)) AS k FROM g)
SELECT fips, date, cases, deaths, false AS filled FROM clean
UNION ALL
SELECT fips, CAST(da + CAST(k AS INTEGER) AS DATE),
  CAST(trunc((ca * gap + (cb - ca) * k) / gap) AS BIGINT),
  CAST(trunc((xa * gap + (xb - xa) * k) / gap) AS BIGINT), true FROM k"""


def resolve_county_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requests given as a county code or as 'county, state' to county codes.

    A digits-only request matches the equal code. Otherwise the text splits at its
    last comma into a trimmed name (without a trailing ' County') and a trimmed
    state, matched exactly against trimmed panel names. Both lookups are equi-joins;
    a request without any match gives one row with a null code.
    """
    panel = panel.filter(F.col("fips").isNotNull())
    req = requests.select("request").distinct()
    by_code = F.col("request").rlike(r"^[0-9]+$")
    has_comma = F.col("request").contains(",")
    name = F.regexp_replace(F.trim(F.regexp_extract("request", r"^(.*),[^,]*$", 1)), " County$", "")
    state = F.trim(F.regexp_extract("request", r",([^,]*)$", 1))
    codes = panel.select("fips").distinct()
    places = panel.select("fips", F.trim("county").alias("q_name"), F.trim("state").alias("q_state")).distinct()
    coded = req.filter(by_code).join(codes, F.col("request") == F.col("fips"))
    named = (req.filter(~by_code & has_comma)
                .select("request", name.alias("q_name"), state.alias("q_state"))
                .join(places, ["q_name", "q_state"]))
    hits = coded.select("request", "fips").unionByName(named.select("request", "fips")).distinct()
    misses = req.join(hits, "request", "left_anti").withColumn("fips", F.lit(None).cast("string"))
    return hits.unionByName(misses)


@job
def select_counties(spark: SparkSession, root: str, requests: Sequence[str] | None = None) -> DataFrame:
    """Resolve county requests. Without an explicit list, every reporting county is
    requested twice, by code and as 'county County, state', plus one request that
    matches nothing, so the lookup scales with the panel."""
    panel = read_table(spark, root, "county_daily", ["fips", "county", "state"])
    if requests is not None:
        req = spark.createDataFrame([(r,) for r in requests], "request string")
    else:
        known = panel.filter(F.col("fips").isNotNull())
        req = (known.select(F.col("fips").alias("request"))
               .unionByName(known.select(F.concat_ws(", ", F.concat(F.col("county"), F.lit(" County")),
                                                     F.col("state")).alias("request")))
               .unionByName(spark.createDataFrame([("Nowhere, Nowhere",)], "request string")))
    return resolve_county_requests(panel, req)


SELECT_COUNTIES_SQL = """WITH p AS (SELECT fips, county, state FROM county_daily WHERE fips IS NOT NULL),
req AS (SELECT fips AS request FROM p UNION SELECT county || ' County, ' || state FROM p UNION SELECT 'Nowhere, Nowhere'),
hits AS (
  SELECT DISTINCT r.request, p.fips FROM req r JOIN p ON regexp_full_match(r.request, '[0-9]+') AND r.request = p.fips
  UNION
  SELECT DISTINCT r.request, p.fips FROM req r JOIN p
    ON NOT regexp_full_match(r.request, '[0-9]+') AND contains(r.request, ',')
   AND regexp_replace(trim(regexp_extract(r.request, '^(.*),[^,]*$', 1)), ' County$', '') = trim(p.county)
   AND trim(regexp_extract(r.request, ',([^,]*)$', 1)) = trim(p.state))
SELECT request, fips FROM hits
UNION ALL SELECT request, NULL FROM req WHERE request NOT IN (SELECT request FROM hits)"""


@job
def freshness_report(spark: SparkSession, root: str, as_of: str = "2021-03-01") -> DataFrame:
    """Whether each input feed's latest date is recent enough to publish."""
    feeds = [("cases", "county_daily", 1), ("hospital", "hospital_daily", 2)]
    parts = []
    for feed, table, lag in feeds:
        latest = read_table(spark, root, table, ["date"]).agg(F.max("date").alias("latest_date"))
        parts.append(latest.select(F.lit(feed).alias("feed"), "latest_date",
                                   F.datediff(F.lit(as_of).cast("date"), "latest_date").alias("lag_days"),
                                   F.lit(lag).alias("allowed_lag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("fresh", F.col("lag_days") <= F.col("allowed_lag"))


FRESHNESS_REPORT_SQL = """SELECT 'cases' AS feed, max(date) AS latest_date, CAST(DATE '2021-03-01' - max(date) AS INTEGER) AS lag_days,
  1 AS allowed_lag, DATE '2021-03-01' - max(date) <= 1 AS fresh FROM county_daily
UNION ALL
SELECT 'hospital', max(date), CAST(DATE '2021-03-01' - max(date) AS INTEGER), 2, DATE '2021-03-01' - max(date) <= 2 FROM hospital_daily"""


# ---------------------------------------------------------------------------
# Ranks and quartiles across counties


def _rated(spark: SparkSession, root: str) -> DataFrame:
    panel = clean_panel(spark, root, ["date", "fips", "cases"])
    joined = join_validated(panel, crosswalk(spark, root, ["county_fips", "county_pop"]), "fips", "county_fips")
    return joined.select("fips", "date", P.per_capita("cases", "county_pop").alias("rate"))


@job
def daily_rate_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Each day's interpolated quartiles of cases per 100,000, attached to every county row."""
    rated = _rated(spark, root)
    q = (rated.groupBy("date")
              .agg(F.percentile(F.col("rate"), [0.25, 0.5, 0.75]).alias("q"))
              .select("date", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))
    return rated.join(q, "date", "left").select("fips", "date", "rate", "q25", "q50", "q75")


DAILY_RATE_QUARTILES_SQL = f"""WITH {CLEAN_PANEL_CTE},
r AS (SELECT c.fips, c.date, c.cases * 100000.0 / x.county_pop AS rate FROM clean c JOIN county_crosswalk x ON c.fips = x.county_fips),
q AS (SELECT date, quantile_cont(rate, 0.25) AS q25, quantile_cont(rate, 0.5) AS q50, quantile_cont(rate, 0.75) AS q75 FROM r GROUP BY date)
SELECT r.fips, r.date, r.rate, q.q25, q.q50, q.q75 FROM r LEFT JOIN q USING (date)"""


@job
def rank_counties_daily(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked each day by cases per 100,000 (dense, highest first) with the day's lowest rank."""
    return P.rank_by_date(_rated(spark, root), "rate")


RANK_COUNTIES_DAILY_SQL = f"""WITH {CLEAN_PANEL_CTE},
r AS (SELECT c.fips, c.date, c.cases * 100000.0 / x.county_pop AS rate FROM clean c JOIN county_crosswalk x ON c.fips = x.county_fips),
k AS (SELECT fips, date, rate, CASE WHEN rate IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY date ORDER BY rate DESC) AS INTEGER) END AS rank FROM r)
SELECT fips, date, rate, rank, max(rank) OVER (PARTITION BY date) AS max_rank FROM k"""


@job
def rank_extremes(spark: SparkSession, root: str, date: str = "2021-02-27", k: int = 5) -> DataFrame:
    """Counties at the top and bottom ``k`` ranks on one date, ties included."""
    ranked = rank_counties_daily(spark, root).filter(F.col("date") == F.lit(date).cast("date"))
    top = ranked.filter(F.col("rank") <= k).select(F.lit("top").alias("side"), "fips", "rank", "rate")
    bottom = ranked.filter(F.col("rank") > F.col("max_rank") - k).select(F.lit("bottom").alias("side"), "fips", "rank", "rate")
    return top.unionByName(bottom)


RANK_EXTREMES_SQL = f"""WITH k AS ({RANK_COUNTIES_DAILY_SQL}), d AS (SELECT * FROM k WHERE date = DATE '2021-02-27')
SELECT 'top' AS side, fips, rank, rate FROM d WHERE rank <= 5
UNION ALL SELECT 'bottom', fips, rank, rate FROM d WHERE rank > max_rank - 5"""


# ---------------------------------------------------------------------------
# State reports


def _state_totals(spark: SparkSession, root: str) -> DataFrame:
    panel = clean_panel(spark, root, ["date", "state", "fips", "cases", "deaths"])
    return panel.groupBy("state", "date").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


STATE_TOTALS_CTE = f"""{CLEAN_PANEL_CTE},
st AS (SELECT state, date, sum(cases) AS cases, sum(deaths) AS deaths FROM clean GROUP BY state, date)"""


@job
def state_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily state totals with the state's population summed from its counties."""
    pop = crosswalk(spark, root, ["state", "county_pop"]).groupBy("state").agg(F.sum("county_pop").alias("state_pop"))
    return _state_totals(spark, root).join(pop, "state", "left").select("state", "date", "cases", "deaths", "state_pop")


STATE_SERIES_SQL = f"""WITH {STATE_TOTALS_CTE},
pop AS (SELECT state, sum(county_pop) AS state_pop FROM county_crosswalk GROUP BY state)
SELECT st.state, st.date, CAST(st.cases AS BIGINT) AS cases, CAST(st.deaths AS BIGINT) AS deaths,
  CAST(pop.state_pop AS BIGINT) AS state_pop FROM st LEFT JOIN pop USING (state)"""


@job
def count_flat_days(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the reporting days on which the state's total cases did not change."""
    st = _state_totals(spark, root)
    prev = F.lag("cases").over(Window.partitionBy("state").orderBy("date"))
    return (st.withColumn("flat", F.col("cases") == prev)
              .groupBy("state").agg(F.count_if("flat").alias("flat_days"), F.count("cases").alias("n_days")))


COUNT_FLAT_DAYS_SQL = f"""WITH {STATE_TOTALS_CTE},
f AS (SELECT state, cases, cases = lag(cases) OVER (PARTITION BY state ORDER BY date) AS flat FROM st)
SELECT state, count(*) FILTER (WHERE flat) AS flat_days, count(cases) AS n_days FROM f GROUP BY state"""


@job
def growth_days(spark: SparkSession, root: str, pct: float = 10.0) -> DataFrame:
    """State days whose total cases grew more than ``pct`` percent over the previous report."""
    st = _state_totals(spark, root)
    prev = F.lag("cases").over(Window.partitionBy("state").orderBy("date"))
    g = st.withColumn("previous_cases", prev).filter(F.col("previous_cases") > 0)
    g = g.withColumn("growth_pct", F.try_divide((F.col("cases") - F.col("previous_cases")) * 100.0,
                                                F.col("previous_cases").cast("double")))
    return g.filter(F.col("growth_pct") > pct).select("state", "date", "previous_cases", "cases", "growth_pct")


GROWTH_DAYS_SQL = f"""WITH {STATE_TOTALS_CTE},
g AS (SELECT state, date, lag(cases) OVER (PARTITION BY state ORDER BY date) AS previous_cases, cases FROM st)
SELECT state, date, CAST(previous_cases AS BIGINT) AS previous_cases, CAST(cases AS BIGINT) AS cases,
  (cases - previous_cases) * 100.0 / previous_cases AS growth_pct
FROM g WHERE previous_cases > 0 AND (cases - previous_cases) * 100.0 / previous_cases > 10"""


@job
def compound_growth(spark: SparkSession, root: str, d0: str = "2020-06-01", d1: str = "2020-12-01") -> DataFrame:
    """Compound daily growth of each state's total cases between two dates."""
    st = _state_totals(spark, root).filter(F.col("date").isin(F.lit(d0).cast("date"), F.lit(d1).cast("date")))
    agg = st.groupBy("state").agg(
        F.max(F.when(F.col("date") == F.lit(d0).cast("date"), F.col("cases"))).alias("cases_start"),
        F.max(F.when(F.col("date") == F.lit(d1).cast("date"), F.col("cases"))).alias("cases_end"))
    days = F.datediff(F.lit(d1).cast("date"), F.lit(d0).cast("date"))
    cdgr = F.when(F.col("cases_end").isNotNull() & (F.col("cases_start") != 0),
                  F.pow(F.col("cases_end") / F.col("cases_start"), 1.0 / F.col("days")) - 1)
    return (agg.filter(F.col("cases_start").isNotNull()).withColumn("days", days)
               .withColumn("cdgr", cdgr).select("state", "cases_start", "cases_end", "days", "cdgr"))


COMPOUND_GROWTH_SQL = f"""WITH {STATE_TOTALS_CTE},
a AS (SELECT state, max(cases) FILTER (WHERE date = DATE '2020-06-01') AS cases_start,
        max(cases) FILTER (WHERE date = DATE '2020-12-01') AS cases_end FROM st GROUP BY state)
SELECT state, CAST(cases_start AS BIGINT) AS cases_start, CAST(cases_end AS BIGINT) AS cases_end, 183 AS days,
  CASE WHEN cases_end IS NOT NULL AND cases_start <> 0 THEN pow(cases_end / cases_start, 1.0 / 183) - 1 END AS cdgr
FROM a WHERE cases_start IS NOT NULL"""


@job
def case_fatality_ratio(spark: SparkSession, root: str, start: str = "2020-10-01", end: str = "2020-10-31") -> DataFrame:
    """Deaths as a percent of cases per state, summed over an inclusive date range."""
    panel = clean_panel(spark, root, ["date", "state", "fips", "cases", "deaths"])
    panel = panel.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    agg = panel.groupBy("state").agg(F.sum("cases").alias("cases_sum"), F.sum("deaths").alias("deaths_sum"))
    return agg.withColumn("ratio", F.try_divide(100.0 * F.col("deaths_sum"), F.when(F.col("cases_sum") != 0, F.col("cases_sum"))))


CASE_FATALITY_RATIO_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT state, CAST(sum(cases) AS BIGINT) AS cases_sum, CAST(sum(deaths) AS BIGINT) AS deaths_sum,
  100.0 * sum(deaths) / NULLIF(sum(cases), 0) AS ratio
FROM clean WHERE date BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY state"""


@job
def highest_fatality_states(spark: SparkSession, root: str, date: str = "2021-02-28", min_cases: int = 1000,
                            k: int = 10) -> DataFrame:
    """The ``k`` states with the most deaths per hundred cases on a date, among states
    with more than ``min_cases`` cases."""
    panel = clean_panel(spark, root, ["date", "state", "fips", "cases", "deaths"])
    day = panel.filter(F.col("date") == F.lit(date).cast("date"))
    agg = day.groupBy("state").agg(F.sum("cases").alias("cases_sum"), F.sum("deaths").alias("deaths_sum"))
    agg = agg.filter(F.col("cases_sum") > min_cases).withColumn(
        "ratio", F.try_divide(100.0 * F.col("deaths_sum"), F.col("cases_sum").cast("double")))
    return agg.orderBy(F.col("ratio").desc_nulls_last(), F.col("state").asc()).limit(k)


HIGHEST_FATALITY_STATES_SQL = f"""WITH {CLEAN_PANEL_CTE},
a AS (SELECT state, sum(cases) AS cases_sum, sum(deaths) AS deaths_sum FROM clean WHERE date = DATE '2021-02-28' GROUP BY state)
SELECT state, CAST(cases_sum AS BIGINT) AS cases_sum, CAST(deaths_sum AS BIGINT) AS deaths_sum, 100.0 * deaths_sum / cases_sum AS ratio
FROM a WHERE cases_sum > 1000 ORDER BY ratio DESC NULLS LAST, state LIMIT 10"""


# ---------------------------------------------------------------------------
# Metro areas and the crosswalk


@job
def tag_metro_area(spark: SparkSession, root: str) -> DataFrame:
    """Every reporting county with its metro area code and title, null outside one."""
    counties = read_table(spark, root, "county_daily", ["fips"]).filter(F.col("fips").isNotNull()).distinct()
    cw = crosswalk(spark, root, ["county_fips", "cbsacode", "cbsatitle"])
    return (counties.join(cw, counties.fips == cw.county_fips, "left").select("fips", "cbsacode", "cbsatitle"))


TAG_METRO_AREA_SQL = """SELECT d.fips, x.cbsacode, x.cbsatitle FROM (SELECT DISTINCT fips FROM county_daily WHERE fips IS NOT NULL) d
LEFT JOIN county_crosswalk x ON d.fips = x.county_fips"""


@job
def metro_members(spark: SparkSession, root: str) -> DataFrame:
    """Member counties of each metro area as a sorted list."""
    cw = crosswalk(spark, root, ["county_fips", "cbsacode", "cbsatitle"]).filter(F.col("cbsacode").isNotNull())
    out = cw.groupBy("cbsacode").agg(F.max("cbsatitle").alias("cbsatitle"),
                                     F.sort_array(F.collect_set("county_fips")).alias("members"))
    return out.withColumn("n_members", F.size("members"))


METRO_MEMBERS_SQL = """SELECT cbsacode, max(cbsatitle) AS cbsatitle, list_sort(list_distinct(list(county_fips))) AS members,
  CAST(count(DISTINCT county_fips) AS INTEGER) AS n_members FROM county_crosswalk WHERE cbsacode IS NOT NULL GROUP BY cbsacode"""


@job
def metro_case_rollup(spark: SparkSession, root: str) -> DataFrame:
    """County cases rolled up to metro areas per day, then differenced per metro."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    cw = crosswalk(spark, root, ["county_fips", "cbsacode", "cbsatitle", "msa_pop"]).filter(F.col("cbsacode").isNotNull())
    joined = join_validated(panel, cw, "fips", "county_fips")
    agg = joined.groupBy("cbsacode", "date").agg(
        F.max("cbsatitle").alias("cbsatitle"), F.max("msa_pop").alias("msa_pop"),
        F.count(F.lit(1)).alias("n_counties"), F.sum("cases").alias("cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).alias("deaths"))
    w = P.entity_window("cbsacode")
    return agg.select("cbsacode", "date", "cbsatitle", "msa_pop", "n_counties", "cases", "deaths",
                      (F.col("cases") - F.lag("cases").over(w)).alias("daily_cases"),
                      (F.col("deaths") - F.lag("deaths").over(w)).alias("daily_deaths"))


METRO_CASE_ROLLUP_SQL = f"""WITH {CLEAN_PANEL_CTE},
a AS (SELECT x.cbsacode, c.date, max(x.cbsatitle) AS cbsatitle, max(x.msa_pop) AS msa_pop, count(*) AS n_counties,
        CAST(sum(c.cases) AS BIGINT) AS cases, CAST(sum(coalesce(c.deaths, 0)) AS BIGINT) AS deaths
      FROM clean c JOIN county_crosswalk x ON c.fips = x.county_fips WHERE x.cbsacode IS NOT NULL GROUP BY x.cbsacode, c.date)
SELECT *, cases - lag(cases) OVER w AS daily_cases, deaths - lag(deaths) OVER w AS daily_deaths
FROM a WINDOW w AS (PARTITION BY cbsacode ORDER BY date)"""


@job
def fill_county_names(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk rows with a county name filled from the case panel; a code with two
    names fails the job."""
    cw = crosswalk(spark, root)
    src = (read_table(spark, root, "county_daily", ["fips", "county"])
           .filter(F.col("fips").isNotNull()).distinct())
    target = cw.withColumn("county", F.lit(None).cast("string"))
    return update_from(target, src, "county_fips", "fips", {"county": "county"})


FILL_COUNTY_NAMES_SQL = """WITH s AS (SELECT DISTINCT fips, county FROM county_daily WHERE fips IS NOT NULL)
SELECT x.*, s.county FROM county_crosswalk x LEFT JOIN s ON x.county_fips = s.fips"""


# ---------------------------------------------------------------------------
# Regional panel and the county scorecard


@job
def regional_panel(spark: SparkSession, root: str) -> DataFrame:
    """Metro-area daily panel in one job: merge repeated county rows, fill each county's
    missing days on a straight line, map counties to metro areas, sum once per metro
    and date, difference, per-capita rates, 7-row means, the day's quartiles across
    metros, and the day's dense rank by rate."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    filled = P.interpolate_gaps(panel, "fips", ["cases", "deaths"])
    cw = crosswalk(spark, root, ["county_fips", "cbsacode", "cbsatitle", "msa_pop"]).filter(F.col("cbsacode").isNotNull())
    joined = join_validated(filled, cw, "fips", "county_fips")
    region = joined.groupBy("cbsacode", "date").agg(
        F.max("cbsatitle").alias("cbsatitle"), F.max("msa_pop").alias("population"),
        F.count(F.lit(1)).alias("n_counties"), F.sum("cases").alias("cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).alias("deaths"))
    w = P.entity_window("cbsacode")
    region = (region.withColumn("new_cases", F.col("cases") - F.lag("cases").over(w))
                    .withColumn("new_deaths", F.col("deaths") - F.lag("deaths").over(w))
                    .withColumn("cases_per_100k", P.per_capita("cases", "population"))
                    .withColumn("new_cases_avg7", P.rolling_mean("new_cases", "cbsacode")))
    q = (region.groupBy("date").agg(F.percentile(F.col("cases_per_100k"), [0.25, 0.5, 0.75]).alias("q"))
               .select("date", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))
    ranked = P.rank_by_date(region, "cases_per_100k")
    return ranked.join(q, "date", "left").select(
        "cbsacode", "date", "cbsatitle", "population", "n_counties", "cases", "deaths", "new_cases", "new_deaths",
        "cases_per_100k", "new_cases_avg7", "q25", "q50", "q75", "rank", "max_rank")


# Scorecard rules: when each indicator is exceeded and when it is met; otherwise it is failed.
SCORECARD_RULES = {
    "cases": ("false", "value >= 14"),
    "deaths": ("false", "value >= 14"),
    "tests": ("value >= 50", "value >= 45"),
    "positivity": ("value < 0.04", "value <= 0.08"),
    "positivity_2w": ("false", "value <= 0.05"),
    "hospital": ("false", "value < 0.05"),
    "icu": ("false", "value < 0.05"),
}


def weekly_positivity(tests: DataFrame) -> DataFrame:
    """Per county, share of positive tests in its latest complete week (Sunday to Saturday,
    tests known on all seven days), and in that week and the one before if it is complete."""
    weeks = (tests.groupBy("fips", sunday_week_start("date").alias("week"))
             .agg(F.count("tests").alias("days"), F.sum("tests").alias("t"), F.sum("positives").alias("p")).filter("days = 7"))
    recent = (weeks.withColumn("latest", F.max("week").over(Window.partitionBy("fips")))
              .filter(F.col("week") >= F.date_sub("latest", 7)))
    last = lambda c: F.sum(F.when(F.col("week") == F.col("latest"), F.col(c)))
    return recent.groupBy("fips").agg(
        round_half_even(safe_ratio(last("p"), last("t")), 2).alias("positivity"),
        round_half_even(safe_ratio(F.sum("p"), F.sum("t")), 2).alias("positivity_2w"))


def clean_tests(spark: SparkSession, root: str, before: str) -> DataFrame:
    """Daily tests and positives per county before a date, repeated days merged by maximum."""
    raw = read_table(spark, root, "county_tests", ["fips", "date", "tests", "positives"])
    return P.resolve_duplicates(raw.filter(F.col("fips").isNotNull() & (F.col("date") < F.lit(before).cast("date"))), ["fips", "date"])


@job
def county_scorecard(spark: SparkSession, root: str, as_of: str = "2021-03-01") -> DataFrame:
    """Grade each county failed, met or exceeded on seven indicators, by ``SCORECARD_RULES``.

    Indicators: declining days of cases and deaths, tests three days before ``as_of`` per
    30,000 residents, share of positive tests in the latest week and two weeks, and the
    mean daily change in hospital and intensive-care patients. A value that can't be
    computed is null and its grade empty.
    """
    tests = clean_tests(spark, root, as_of)
    day = tests.filter(F.col("date") == F.date_sub(F.lit(as_of).cast("date"), 3)).join(
        crosswalk(spark, root, ["county_fips", "county_pop"]), F.col("fips") == F.col("county_fips"))
    wide = read_table(spark, root, "county_daily", ["fips"]).na.drop().distinct()
    for part in (
            declining_days(spark, root, as_of).select("fips", F.col("declining_days").alias("cases")),
            declining_days(spark, root, as_of, "deaths").select("fips", F.col("declining_days").alias("deaths")),
            day.select("fips", P.per_capita("tests", "county_pop", 30_000.0).alias("tests")),
            weekly_positivity(tests),
            H.hospital_pct_change(spark, root, as_of).select("fips", F.col("mean_pct_change").alias("hospital")),
            H.hospital_pct_change(spark, root, as_of, measure="icu_covid").select("fips", F.col("mean_pct_change").alias("icu"))):
        wide = wide.join(part, "fips", "left")
    names = list(SCORECARD_RULES)
    values = wide.select("fips", *[F.col(n).cast("double").alias(n) for n in names]).unpivot("fips", names, "indicator", "value")
    rules = [f"WHEN indicator = '{n}' AND {rule} THEN '{grade}'" for n, pair in SCORECARD_RULES.items()
             for rule, grade in zip(pair, ("exceeded", "met"))]
    return values.withColumn("grade", F.expr(f"CASE WHEN value IS NULL THEN '' {' '.join(rules)} ELSE 'failed' END"))


@job
def reopening_status(spark: SparkSession, root: str, as_of: str = "2021-03-01") -> DataFrame:
    """Weekly case rate, test rate and positivity of every county, the tier of cases and
    of positivity, and the stricter of both.

    Test results arrive late, so the latest week has neither test rate nor positivity.
    """
    cases = reopening_tiers(spark, root, as_of).withColumnRenamed("tier", "case_tier")
    ago = F.datediff(F.lit(as_of).cast("date"), F.col("date"))
    weeks = (clean_tests(spark, root, as_of).filter(ago.between(8, 21))
             .groupBy("fips", F.ceil(ago / 7).cast("int").alias("period"))
             .agg(F.avg("tests").alias("daily"), F.sum("tests").alias("t"), F.sum("positives").alias("p"))
             .join(crosswalk(spark, root, ["county_fips", "county_pop"]), F.col("fips") == F.col("county_fips")))
    rates = weeks.select("fips", "period", round_half_even(P.per_capita("daily", "county_pop"), 2).alias("test_rate"),
                         round_half_even(safe_ratio(F.col("p"), F.col("t")), 3).alias("positivity"))
    test_tier = P.assign_tier(F.col("positivity"), (0.02, 0.05, 0.08))
    return cases.join(rates, ["fips", "period"], "left").select(
        "fips", "period", "period_start", "case_rate", "test_rate", "positivity", "case_tier",
        test_tier.alias("test_tier"), F.greatest("case_tier", test_tier).alias("overall_tier"))


REGIONAL_PANEL_SQL = f"""WITH f AS ({FILL_CASE_GAPS_SQL}),
j AS (SELECT f.*, x.cbsacode, x.cbsatitle, x.msa_pop FROM f JOIN county_crosswalk x ON f.fips = x.county_fips WHERE x.cbsacode IS NOT NULL),
r AS (SELECT cbsacode, date, max(cbsatitle) AS cbsatitle, max(msa_pop) AS population, count(*) AS n_counties,
        CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths FROM j GROUP BY cbsacode, date),
d AS (SELECT *, cases - lag(cases) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths,
        cases * 100000.0 / population AS cases_per_100k FROM r WINDOW w AS (PARTITION BY cbsacode ORDER BY date)),
m AS (SELECT *, CASE WHEN count(new_cases) OVER w7 = 7 THEN avg(new_cases) OVER w7 END AS new_cases_avg7
      FROM d WINDOW w7 AS (PARTITION BY cbsacode ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
q AS (SELECT date, quantile_cont(cases_per_100k, 0.25) AS q25, quantile_cont(cases_per_100k, 0.5) AS q50,
        quantile_cont(cases_per_100k, 0.75) AS q75 FROM m GROUP BY date),
k AS (SELECT m.*, CASE WHEN cases_per_100k IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY date ORDER BY cases_per_100k DESC) AS INTEGER) END AS rank FROM m)
SELECT k.cbsacode, k.date, k.cbsatitle, k.population, k.n_counties, k.cases, k.deaths, k.new_cases, k.new_deaths,
  k.cases_per_100k, k.new_cases_avg7, q.q25, q.q50, q.q75, k.rank, max(k.rank) OVER (PARTITION BY k.date) AS max_rank
FROM k LEFT JOIN q USING (date)"""


@job
def lookback_summary(spark: SparkSession, root: str, as_of: str = "2021-03-01",
                     offsets: Sequence[int] = (31, 15, 8)) -> DataFrame:
    """Per county: cumulative cases 31, 15 and 8 days before ``as_of`` (a month, two
    weeks and a week ago in the reports' convention) and on its latest date before
    ``as_of``; the increase over the last week, its percent change, and the county's
    rank by that increase (largest first)."""
    panel = clean_panel(spark, root, ["date", "fips", "cases"], before=as_of)
    a = F.lit(as_of).cast("date")
    aggs = [F.max(F.when(F.col("date") == F.date_sub(a, o), F.col("cases"))).alias(f"cases_{o}d_ago") for o in offsets]
    out = panel.groupBy("fips").agg(*aggs, F.max_by("cases", "date").alias("cases_latest"),
                                    F.max("date").alias("latest_date"))
    week = f"cases_{offsets[-1]}d_ago"
    out = out.withColumn("weekly_increase", F.col("cases_latest") - F.col(week)).withColumn(
        "weekly_pct_change", round_half_even(F.try_divide((F.col("cases_latest") - F.col(week)) * 100.0,
                                                           F.when(F.col(week) != 0, F.col(week).cast("double"))), 1))
    return global_dense_rank(out, "weekly_increase", "increase_rank")


LOOKBACK_SUMMARY_SQL = f"""WITH {CLEAN_PANEL_CTE},
a AS (SELECT fips, max(cases) FILTER (WHERE date = DATE '2021-03-01' - 31) AS cases_31d_ago,
        max(cases) FILTER (WHERE date = DATE '2021-03-01' - 15) AS cases_15d_ago,
        max(cases) FILTER (WHERE date = DATE '2021-03-01' - 8) AS cases_8d_ago,
        arg_max(cases, date) AS cases_latest, max(date) AS latest_date FROM clean WHERE date < DATE '2021-03-01' GROUP BY fips),
b AS (SELECT *, cases_latest - cases_8d_ago AS weekly_increase,
        round_even((cases_latest - cases_8d_ago) * 100.0 / NULLIF(cases_8d_ago, 0) * 10, 0) / 10 AS weekly_pct_change FROM a)
SELECT *, CASE WHEN weekly_increase IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY weekly_increase DESC) AS INTEGER) END AS increase_rank FROM b"""


WEEK_OVER_WEEK_SQL = f"""WITH p AS ({COUNTY_INDICATOR_PANEL_SQL}),
v AS (SELECT fips, max(daily_avg7) FILTER (WHERE date = DATE '2021-03-01' - 1) AS value_now,
        max(daily_avg7) FILTER (WHERE date = DATE '2021-03-01' - 8) AS value_before FROM p GROUP BY fips)
SELECT fips, value_now, value_before,
  CASE WHEN value_now > 10 AND value_before > 10 THEN round_even((value_now - value_before) * 100 / value_before * 10, 0) / 10 END AS pct_change
FROM v"""


@job
def national_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date: cumulative cases and deaths summed over the reporting counties (clean
    panel, null deaths ignored), the number of reporting counties, and the day's new
    cases against the previous reported date."""
    panel = clean_panel(spark, root, ["date", "fips", "cases", "deaths"])
    daily = panel.groupBy("date").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
                                      F.count(F.lit(1)).alias("n_counties"))
    # One row per date, so the whole series is small; the lag runs over it in one task.
    return daily.withColumn("new_cases", F.col("cases") - F.lag("cases").over(Window.orderBy("date")))


NATIONAL_DAILY_TOTALS_SQL = f"""WITH {CLEAN_PANEL_CTE},
d AS (SELECT date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS n_counties FROM clean GROUP BY date)
SELECT *, cases - lag(cases) OVER (ORDER BY date) AS new_cases FROM d"""


CLEAN_TESTS_CTE = """tested AS (SELECT fips, date, max(tests) AS tests, max(positives) AS positives
  FROM county_tests WHERE fips IS NOT NULL AND date < DATE '2021-03-01' GROUP BY fips, date)"""

COUNTY_SCORECARD_SQL = f"""WITH {CLEAN_TESTS_CTE}, cd AS ({DECLINING_DAYS_SQL}),
dd AS ({DECLINING_DAYS_SQL.replace("cases - lag(cases)", "deaths - lag(deaths)")}),
h AS ({H.HOSPITAL_PCT_CHANGE_SQL}),
i AS ({H.HOSPITAL_PCT_CHANGE_SQL.replace("m.hospitalized_covid", "m.icu_covid").replace("p.hospitalized_covid", "p.icu_covid")}),
w AS (SELECT fips, date - CAST(dayofweek(date) AS INTEGER) AS week, sum(tests) AS t, sum(positives) AS p
      FROM tested GROUP BY ALL HAVING count(tests) = 7),
l AS (SELECT fips, max(week) AS week FROM w GROUP BY fips),
s AS (SELECT l.fips, a.p / nullif(a.t, 0) AS one, (a.p + coalesce(b.p, 0)) / nullif(a.t + coalesce(b.t, 0), 0) AS two
      FROM l JOIN w a ON a.fips = l.fips AND a.week = l.week LEFT JOIN w b ON b.fips = l.fips AND b.week = l.week - 7),
v AS (SELECT f.fips, CAST(cd.declining_days AS DOUBLE) AS cases, CAST(dd.declining_days AS DOUBLE) AS deaths,
        t.tests * 30000.0 / x.county_pop AS tests, round_even(s.one * 100, 0) / 100 AS positivity,
        round_even(s.two * 100, 0) / 100 AS positivity_2w, h.mean_pct_change AS hospital, i.mean_pct_change AS icu
      FROM (SELECT DISTINCT fips FROM county_daily WHERE fips IS NOT NULL) f LEFT JOIN cd USING (fips) LEFT JOIN dd USING (fips)
      LEFT JOIN tested t ON t.fips = f.fips AND t.date = DATE '2021-02-26' LEFT JOIN county_crosswalk x ON x.county_fips = f.fips
      LEFT JOIN s ON s.fips = f.fips LEFT JOIN h ON h.fips = f.fips LEFT JOIN i ON i.fips = f.fips),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (value FOR indicator IN (cases, deaths, tests, positivity, positivity_2w, hospital, icu)))
SELECT fips, indicator, value, CASE WHEN value IS NULL THEN ''
  WHEN indicator IN ('cases', 'deaths') THEN if(value >= 14, 'met', 'failed')
  WHEN indicator = 'tests' THEN CASE WHEN value < 45 THEN 'failed' WHEN value < 50 THEN 'met' ELSE 'exceeded' END
  WHEN indicator = 'positivity' THEN CASE WHEN value < 0.04 THEN 'exceeded' WHEN value <= 0.08 THEN 'met' ELSE 'failed' END
  WHEN indicator = 'positivity_2w' THEN if(value <= 0.05, 'met', 'failed')
  ELSE if(value < 0.05, 'met', 'failed') END AS grade FROM u"""

REOPENING_STATUS_SQL = f"""WITH {CLEAN_TESTS_CTE}, c AS ({REOPENING_TIERS_SQL}),
w AS (SELECT c.fips, c.period, avg(t.tests) AS daily, sum(t.tests) AS t, sum(t.positives) AS p
      FROM c JOIN tested t ON t.fips = c.fips AND t.date BETWEEN c.period_start AND c.period_start + 6 WHERE c.period > 1 GROUP BY ALL),
r AS (SELECT w.fips, w.period, round_even(daily * 100000.0 / county_pop * 100, 0) / 100 AS test_rate,
        round_even(p / nullif(t, 0) * 1000, 0) / 1000 AS positivity FROM w JOIN county_crosswalk x ON w.fips = x.county_fips),
q AS (SELECT *, CASE WHEN positivity IS NULL THEN NULL WHEN positivity < 0.02 THEN 1 WHEN positivity < 0.05 THEN 2
        WHEN positivity <= 0.08 THEN 3 ELSE 4 END AS test_tier FROM r)
SELECT c.fips, c.period, c.period_start, c.case_rate, q.test_rate, q.positivity, c.tier AS case_tier, q.test_tier,
  greatest(c.tier, q.test_tier) AS overall_tier FROM c LEFT JOIN q ON q.fips = c.fips AND q.period = c.period"""
