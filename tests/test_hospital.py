import pytest

from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tidepool.plans import hospital as H

CASES = [
    ("hospital_utilization", H.hospital_utilization, H.HOSPITAL_UTILIZATION_SQL),
    ("weekly_icu_share", H.weekly_icu_share, H.WEEKLY_ICU_SHARE_SQL),
    ("recent_weeks_icu_share", H.recent_weeks_icu_share, H.RECENT_WEEKS_ICU_SHARE_SQL),
    ("hospital_pct_change", H.hospital_pct_change, H.HOSPITAL_PCT_CHANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf)), rows_of_duck(duck, sql), name)
