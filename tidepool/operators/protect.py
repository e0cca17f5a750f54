"""Column protection: per-record random keys, AES-GCM encryption and decryption.

Keys come from the operating system's secure random source inside executor tasks
and are written to their own table before any use; every later step reads the
stored keys, so a retried task can never leave data encrypted under a key that
was not kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F

from tidepool.sources.tables import path_has_data

KEY_BYTES = 32


def _with_random_keys(batches):
    for pdf in batches:
        pdf = pdf.copy()
        pdf["key"] = [os.urandom(KEY_BYTES) for _ in range(len(pdf))]
        yield pdf


def make_row_keys(ids: DataFrame, id_col: str, path: str) -> DataFrame:
    """One random 256-bit key per distinct id, kept in the table at ``path``.

    Ids that already have a stored key keep it; only new ids get keys, which are
    appended. The returned frame is read back from the stored table.
    """
    spark = ids.sparkSession
    wanted = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    if path_has_data(spark, path):
        stored = spark.read.parquet(path)
        wanted = wanted.join(stored.select(id_col), id_col, "left_anti")
    schema = f"{id_col} string, key binary"
    fresh = wanted.select(F.col(id_col).cast("string")).mapInPandas(_with_random_keys, schema)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def encrypt_column(df: DataFrame, keys: DataFrame, id_col: str, col: str, aad_col: str, out: str) -> DataFrame:
    """AES-256-GCM of ``col`` under the row's key with ``aad_col`` as associated data.

    Spark draws a fresh random 12-byte IV per value and stores IV, ciphertext and
    the 16-byte tag together. Rows without a key get a null ciphertext.
    """
    j = df.join(keys.select(id_col, F.col("key").alias("__key")), id_col, "left")
    enc = F.expr(f"aes_encrypt(cast(`{col}` as binary), __key, 'GCM', 'DEFAULT', unhex(''), cast(`{aad_col}` as binary))")
    return j.withColumn(out, enc).drop("__key", col)


def decrypt_column(df: DataFrame, keys: DataFrame, id_col: str, col: str, aad_col: str, out: str) -> DataFrame:
    """Decrypt ``col``; a missing or wrong key, or a changed associated value, gives null."""
    j = df.join(keys.select(id_col, F.col("key").alias("__key")), id_col, "left")
    dec = F.expr(f"cast(try_aes_decrypt(`{col}`, __key, 'GCM', 'DEFAULT', cast(`{aad_col}` as binary)) as string)")
    return j.withColumn(out, dec).drop("__key")
