"""Read the named Parquet tables of a table folder.

A folder holds one ``<name>.parquet`` per table. Jobs name the columns they need
so that the scan reads only those (the plan shows them in ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one entry (a table written before)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """(folder, file-name pattern) holding table ``name``.

    A table is either one file ``<name>.parquet`` in ``root`` or a folder of that
    name holding its part files; ``name`` may carry a '*' to take several files.
    """
    path = table_path(root, name)
    if "*" not in name and _is_dir(spark, path):
        return path, "*.parquet"
    return root.rstrip("/"), f"{name}.parquet"


def stream_table(spark: SparkSession, root: str, name: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a stream with a declared schema.

    The file source watches the table's folder and picks the table's files by
    name, so files that land there later are read by the next micro-batch.
    """
    folder, pattern = table_files(spark, root, name)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_files(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Batch read of the same files ``stream_table`` watches."""
    folder, pattern = table_files(spark, root, name)
    return spark.read.schema(schema).option("pathGlobFilter", pattern).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (tokenizing long texts) every core.

    A small table stored in few row groups scans into fewer partitions than there
    are task slots; only then are its rows dealt round-robin over the default
    parallelism. Large inputs already have enough partitions and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
