"""Card number protection jobs: shopper keys, encryption and decryption."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators import protect
from tidepool.plans.registry import job
from tidepool.session import new_output_dir, shared_dir
from tidepool.sources.tables import read_table


def key_table_path(spark: SparkSession, root: str) -> str:
    """A stable key table location per input folder, so re-runs reuse stored keys."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/row_keys/{tag}"


@job
def make_row_keys(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One stored random 256-bit key per shopper; existing keys are reused."""
    orders = read_table(spark, root, "checkout_orders", ["user_id"])
    return protect.make_row_keys(orders, "user_id", path or key_table_path(spark, root))


@job
def encrypt_card_numbers(spark: SparkSession, root: str, keys_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Encrypt each distinct order's card number with its shopper's key, bound to the
    order id, and write the encrypted orders."""
    keys = make_row_keys(spark, root, keys_path)
    orders = (read_table(spark, root, "checkout_orders", ["order_id", "user_id", "credit_card"])
              .dropDuplicates(["order_id"])
              .select("order_id", "user_id", F.col("credit_card.credit_card_number").alias("__card")))
    enc = protect.encrypt_column(orders, keys, "user_id", "__card", "order_id", "card_enc")
    path = out_dir or new_output_dir(spark, "encrypted_orders")
    enc.select("order_id", "user_id", "card_enc").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@job
def decrypt_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Decrypt the stored card numbers; a missing or wrong key gives null."""
    keys_path = key_table_path(spark, root)
    enc = encrypt_card_numbers(spark, root, keys_path)
    keys = spark.read.parquet(keys_path)
    return protect.decrypt_column(enc, keys, "user_id", "card_enc", "order_id", "card_number").select(
        "order_id", "card_number")
