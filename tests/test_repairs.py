"""Cases that the given tables don't hold, on rows made up for the tests."""

import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F
from tidepool.operators.ordering import global_dense_rank
from tidepool.plans import shop


def test_ranks_of_a_million_values_are_exact(spark):
    n = 1_000_000
    df = spark.range(n).select(F.pmod(F.col("id") * 7919, F.lit(n)).alias("v"), F.lit("x").alias("extra"))
    wrong = global_dense_rank(df, "v").filter(F.col("rank") != F.lit(n) - F.col("v"))
    assert wrong.count() == 0


def test_orders_fail_without_a_dollar_rate(spark, tiny, tmp_path):
    for table in ("checkout_orders", "product_catalog", "currency_rates"):
        df = spark.read.parquet(f"{tiny}/{table}.parquet")
        df = df.filter("currency_code != 'USD'") if table == "currency_rates" else df
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    got = shop.price_orders(spark, str(tmp_path))
    orders = spark.read.parquet(f"{tiny}/checkout_orders.parquet").select("order_id").distinct().count()
    assert got.count() == orders and got.filter("status != 'failed'").count() == 0


def test_local_session_works_without_a_checkpoint_folder():
    code = ("from tidepool.session import get_session, new_output_dir\n"
            "s = get_session('local[1]', 1)\n"
            "p = new_output_dir(s, 'job'); s.range(3).write.parquet(p)\n"
            "assert s.read.parquet(p).count() == 3 and new_output_dir(s, 'job').split('/job/')[0] == p.split('/job/')[0]\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
