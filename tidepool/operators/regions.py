"""Place-name cleaning and roll-ups from places to regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def strip_markers(col: Column, markers: Sequence[str]) -> Column:
    """Remove the first marker (in list order) found in the text, then trim outer
    spaces; text without any marker is kept as it is, trimmed."""
    out = F.trim(col)
    for m in reversed(list(markers)):
        out = F.when(col.contains(m), F.trim(F.replace(col, F.lit(m), F.lit("")))).otherwise(out)
    return out


def region_positivity(tests: DataFrame, crosswalk: DataFrame, markers: Sequence[str] = ()) -> DataFrame:
    """Tests and positives summed from cleaned place names to regions, once per place
    row, with the share positive and positives per 1,000 residents.

    ``tests``: (place, tests, positives); ``crosswalk``: (place, region, population)
    with one row per place. Places without a region are left out.
    """
    clean = tests.withColumn("place", strip_markers(F.col("place"), markers))
    cw = crosswalk.withColumn("place", strip_markers(F.col("place"), markers))
    pops = cw.groupBy("region").agg(F.sum("population").alias("population"))
    joined = clean.join(cw.select("place", "region"), "place")
    agg = joined.groupBy("region").agg(F.sum("tests").alias("tests"), F.sum("positives").alias("positives"))
    agg = agg.join(pops, "region", "left")
    return agg.select(
        "region", "tests", "positives", "population",
        F.try_divide(F.col("positives").cast("double"), F.when(F.col("tests") != 0, F.col("tests").cast("double"))).alias("share_positive"),
        F.try_divide(F.col("positives") * 1000.0, F.when(F.col("population") != 0, F.col("population").cast("double"))).alias("positives_per_1000"))
