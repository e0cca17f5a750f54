import pytest

from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tidepool.plans import county as C

CASES = [
    ("county_indicator_panel", C.county_indicator_panel, C.COUNTY_INDICATOR_PANEL_SQL),
    ("latest_severity", C.latest_severity, C.LATEST_SEVERITY_SQL),
    ("reopening_tiers", C.reopening_tiers, C.REOPENING_TIERS_SQL),
    ("declining_days", C.declining_days, C.DECLINING_DAYS_SQL),
    ("scan_case_window", C.scan_case_window, C.SCAN_CASE_WINDOW_SQL),
    ("first_crossing", C.first_crossing, C.FIRST_CROSSING_SQL),
    ("last_seven_rows", C.last_seven_rows, C.LAST_SEVEN_ROWS_SQL),
    ("keep_active_counties", C.keep_active_counties, C.KEEP_ACTIVE_COUNTIES_SQL),
    ("unpivot_case_measures", C.unpivot_case_measures, C.UNPIVOT_CASE_MEASURES_SQL),
    ("day_over_day_change", C.day_over_day_change, C.DAY_OVER_DAY_CHANGE_SQL),
    ("fill_case_gaps", C.fill_case_gaps, C.FILL_CASE_GAPS_SQL),
    ("select_counties", C.select_counties, C.SELECT_COUNTIES_SQL),
    ("freshness_report", C.freshness_report, C.FRESHNESS_REPORT_SQL),
    ("daily_rate_quartiles", C.daily_rate_quartiles, C.DAILY_RATE_QUARTILES_SQL),
    ("rank_counties_daily", C.rank_counties_daily, C.RANK_COUNTIES_DAILY_SQL),
    ("rank_extremes", C.rank_extremes, C.RANK_EXTREMES_SQL),
    ("state_series", C.state_series, C.STATE_SERIES_SQL),
    ("count_flat_days", C.count_flat_days, C.COUNT_FLAT_DAYS_SQL),
    ("growth_days", C.growth_days, C.GROWTH_DAYS_SQL),
    ("compound_growth", C.compound_growth, C.COMPOUND_GROWTH_SQL),
    ("case_fatality_ratio", C.case_fatality_ratio, C.CASE_FATALITY_RATIO_SQL),
    ("highest_fatality_states", C.highest_fatality_states, C.HIGHEST_FATALITY_STATES_SQL),
    ("tag_metro_area", C.tag_metro_area, C.TAG_METRO_AREA_SQL),
    ("metro_members", C.metro_members, C.METRO_MEMBERS_SQL),
    ("metro_case_rollup", C.metro_case_rollup, C.METRO_CASE_ROLLUP_SQL),
    ("fill_county_names", C.fill_county_names, C.FILL_COUNTY_NAMES_SQL),
    ("regional_panel", C.regional_panel, C.REGIONAL_PANEL_SQL),
    ("lookback_summary", C.lookback_summary, C.LOOKBACK_SUMMARY_SQL),
    ("week_over_week", C.week_over_week, C.WEEK_OVER_WEEK_SQL),
    ("national_daily_totals", C.national_daily_totals, C.NATIONAL_DAILY_TOTALS_SQL),
    ("county_scorecard", C.county_scorecard, C.COUNTY_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf)), rows_of_duck(duck, sql), name)


def test_county_scorecard_grades(spark, sf):
    rows = C.county_scorecard(spark, sf).collect()
    assert {r.indicator for r in rows} == set(C.SCORECARD_RULES)
    assert len(rows) == 7 * len({r.fips for r in rows})
    assert {r.grade for r in rows} == {"", "failed", "met", "exceeded"}
    for r in rows:
        assert (r.value is None) == (r.grade == "")
        if r.value is not None and r.indicator in ("cases", "deaths"):
            assert r.grade == ("met" if r.value >= 14 else "failed")
        elif r.value is not None and r.indicator in ("hospital", "icu"):
            assert r.grade == ("met" if r.value < 0.05 else "failed")


def test_interpolate_gaps_edge_cases(spark):
    from tidepool.operators.panel import interpolate_gaps
    df = spark.createDataFrame([("a", "2020-01-01", 10, 1), ("a", "2020-01-04", 20, None),
                                ("b", "2020-01-01", 20, 5), ("b", "2020-01-04", 10, 2)],
                               "fips string, d string, cases long, deaths long").selectExpr(
        "fips", "cast(d as date) as date", "cases", "deaths")
    got = {(r.fips, str(r.date), r.cases, r.deaths, r.filled) for r in interpolate_gaps(df, "fips", ["cases", "deaths"]).collect()}
    assert ("a", "2020-01-02", 13, None, True) in got and ("a", "2020-01-03", 16, None, True) in got
    assert ("b", "2020-01-02", 16, 4, True) in got and ("b", "2020-01-03", 13, 3, True) in got
    assert len(got) == 8


def test_rolling_mean_and_doubling_time(spark):
    from pyspark.sql import functions as F
    from tidepool.operators import panel as P
    rows = [(k, i, float(i)) for k in ("a", "b") for i in range(1, 8)]
    df = spark.createDataFrame(rows, "k string, date int, v double")
    got = sorted((r.k, r.date, r.m) for r in df.select("k", "date", P.rolling_mean("v", "k").alias("m")).collect())
    assert [m for k, d, m in got if k == "a"] == [None] * 6 + [4.0]
    assert [m for k, d, m in got if k == "b"] == [None] * 6 + [4.0]
    rising = spark.createDataFrame([("r", i, 100 + int(100 * i / 6)) for i in range(7)] + [("f", i, 100) for i in range(7)],
                                   "fips string, date int, cases long")
    dt = {(r.fips, r.date): r.doubling_time for r in P.doubling_time(rising, "cases", "fips").collect()}
    assert abs(dt[("r", 6)] - 6.0) < 1e-9 and dt[("f", 6)] is None


def test_indicator_panel_fails_on_repeated_crosswalk_code(spark, sf):
    from tidepool.plans.county import clean_panel, crosswalk, indicator_panel
    cw = crosswalk(spark, sf)
    doubled = cw.unionByName(cw.limit(1))
    with pytest.raises(Exception):
        indicator_panel(clean_panel(spark, sf), doubled, "2020-06-01", "2021-03-01").collect()


def test_assign_tier_bounds(spark):
    from pyspark.sql import functions as F
    from tidepool.operators.panel import assign_tier
    df = spark.createDataFrame([(0.99,), (1.0,), (4.0,), (7.0,), (7.01,), (None,)], "x double")
    assert [r.t for r in df.select(assign_tier(F.col("x")).alias("t")).collect()] == [1, 2, 3, 3, 4, None]
