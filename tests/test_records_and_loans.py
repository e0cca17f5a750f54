import pytest
from pyspark.errors import PySparkException
from tidepool.operators import changes as M


def test_upsert_refuses_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    rows = spark.createDataFrame([(2, "b"), (2, "c")], "id int, v string")
    with pytest.raises(PySparkException, match="repeated"):
        M.upsert(target, rows, ["id"], "merge").collect()
