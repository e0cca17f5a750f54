import os
import tempfile

import duckdb
import pytest

from tidepool.session import get_session

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "embeddings", "pages", "benchmark", "labels", "conversations", "review_messages", "county_daily",
          "county_crosswalk", "hospital_daily", "loan_ledger", "product_catalog", "currency_rates",
          "cart_events", "checkout_orders", "game_scores", "doc_changes", "web_sessions",
          "county_tests", "posts", "access_policies", "face_annotations"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidepool-tests-")
    s = get_session("local[4]", 4, extra={"spark.checkpoint.dir": work,
                                           "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
