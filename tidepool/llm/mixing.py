"""Mix sources to target sizes by entropy balancing: document rates as even as the targets allow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.operators.ordering import global_running_sum
from tidepool.sources.tables import read_table

# Relative weights of the sources, in order of name, over and over.
WEIGHTS = (5, 2, 1)
# Size of the mix against all sizes, and the most a document or source is repeated.
SHARE = 1.5
MOST = 2
# Rates are kept in whole millionths, so that every run adds them up alike.
UNIT = 1_000_000
MAX_STEPS = 40
TOLERANCE = 1e-6

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in order of name (null last) weigh ``weights`` in turn and divide ``share``
    of all sizes. A target stops at ``most`` times the source's size; the excess goes to
    the others by weight. The level that results is the largest one any number of
    stopped sources, taken in order of size per weight, leaves to the rest.
    """
    everything = Window.partitionBy()
    rows = sources.withColumn("__rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    rows = rows.withColumn("__weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                    (F.col("__rank") - 1) % len(weights) + 1))
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("__weight"), "__rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    left = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("__level", (F.sum("source_size").over(everything) * float(share) - stopped) / left)
    return rows.withColumn("target", F.least(limit, F.max("__level").over(everything) * F.col("__weight"))).drop(
        "__rank", "__weight", "__level")


def _tilt() -> tuple:
    """A document's leaning (near 1 for sizes far above the source's mean) and its rate."""
    lean = F.col("size") / F.greatest(F.col("size") + F.col("__mean"), F.lit(1.0))
    return lean, F.least(F.exp(F.least(F.col("__tilt") * lean, F.lit(1.0))), F.lit(float(MOST)))


def balance(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve every source's tilt so that its documents' rates meet its target.

    Of all rates between 0 and ``MOST`` that give the targets, these are the nearest to
    1 in entropy, a document counting in proportion to its size plus the source's mean:
    exp(tilt * leaning). The dual has one unknown per source; Newton steps, halved into
    a bracket where they leave it, run for all sources at once on ``cells``, the number
    of documents per source and size. Returns ``sources`` with ``__mean`` and ``__tilt``.
    """
    state = (sources.join(cells.groupBy("source_key").agg(
                 (F.sum(F.col("size") * F.col("n")) / F.greatest(F.sum("n"), F.lit(1))).alias("__mean")), "source_key")
             .withColumns({"__low": F.lit(-1e3), "__high": F.lit(1e6), "__off": F.lit(1.0)})
             .withColumn("__tilt", F.when(F.col("target") >= F.col("source_size") * (MOST - TOLERANCE), F.col("__high"))
                         .otherwise(F.log(F.col("target") / F.col("source_size")))).checkpoint())
    for _ in range(MAX_STEPS):
        lean, rate = _tilt()
        taken = F.col("n") * F.col("size") * rate
        exact = lambda c: F.sum((c * 1000).cast("decimal(38,0)")).cast("double") / 1000
        sums = (cells.join(state.select("source_key", "__mean", "__tilt"), "source_key").groupBy("source_key")
                .agg(exact(taken).alias("__taken"),
                     exact(F.when(rate < MOST, taken * lean).otherwise(0.0)).alias("__slope")))
        over = F.col("__taken") > F.col("target")
        low, high = F.when(over, F.col("__low")).otherwise(F.col("__tilt")), F.when(over, F.col("__tilt")).otherwise(F.col("__high"))
        step = F.col("__tilt") - (F.col("__taken") - F.col("target")) / F.greatest("__slope", F.lit(1e-9))
        inside = (step > low) & (step < high)
        done = F.abs(F.col("__taken") - F.col("target")) <= TOLERANCE * F.greatest("target", F.lit(1.0))
        state = state.join(sums, "source_key").select(
            *sources.columns, "__mean",
            F.when(done, F.col("__tilt")).when(inside, step).otherwise((low + F.least(high, F.abs(low) * 2 + 1)) / 2).alias("__tilt"),
            low.alias("__low"), high.alias("__high"), F.when(done, 0.0).otherwise(1.0).alias("__off")).checkpoint()
        if not state.agg(F.max("__off")).first()[0]:
            break
    return state


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Copies each document gets so that every source comes near its target size.

    Returns one row per distinct (id, source, text): ``doc_id``, ``source``, ``text_hash``,
    ``rows`` (how often it is repeated in ``docs``), ``size`` (its words; null text: 0),
    ``source_size``, ``target``, ``copies`` of each of its rows and ``more``, the number of
    its rows that get one copy more; no row gets over ``MOST``.
    Whole copies follow from the rate; of its fraction, documents in order of source and
    size take turns, so a source misses its target by about one document at most.
    Repeated rows take turns like other documents. Nulls count as a source and an id of their own.
    Reruns agree; columns other than the three named are ignored.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(text_col).alias("text_hash"),
                        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0))
                        .cast("bigint").alias("size"))
            .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("rows"))
            .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint())
    cells = rows.groupBy("source_key", "source", "size").agg(F.sum("rows").alias("n")).checkpoint()
    sources = source_targets(cells.groupBy("source_key", "source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")))
    state = balance(cells, sources)
    _, rate = _tilt()
    rated = (rows.join(state.drop("source"), "source_key")
             .withColumn("__rate", F.round(rate * UNIT).cast("bigint"))
             .withColumn("__part", F.col("__rate") % UNIT * F.col("rows"))
             .withColumn("__order", F.xxhash64("doc_id", "text_hash"))
             .select(*rows.columns, "source_size", "target", "__rate", "__part", "__order"))
    placed = global_running_sum(rated, ["source_key", "size", "__order", "doc_id", "text_hash"], ["__part"])
    turn = lambda c: F.floor(c / F.lit(UNIT))
    more = turn(F.col("__part_before") + F.col("__part")) - turn(F.col("__part_before"))
    return placed.select("doc_id", "source", "text_hash", "rows", "size", "source_size", "target",
                         F.floor(F.col("__rate") / F.lit(UNIT)).cast("int").alias("copies"), more.cast("bigint").alias("more"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return (mix_sources(docs).withColumn("__row", F.explode(F.sequence(F.lit(1), "rows")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("copies") + (F.col("__row") <= F.col("more")).cast("int"))).alias("taken")))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, none for a document not taken.

    Rows repeated with the same id, source and text can't be told apart here: all get one
    copy more if half of them or more should. Remove repeats first to meet targets closely.
    """
    key = {"doc_id": F.col("doc_id"), "source": F.col("source").cast("string"), "text_hash": F.xxhash64("text")}
    mix = mix_sources(docs).select(*[F.col(k).alias(f"__mix_{k}") for k in key],
                                 (F.col("copies") + (2 * F.col("more") >= F.col("rows")).cast("int")).alias("__mix_copies"))
    same = [c.eqNullSafe(F.col(f"__mix_{k}")) for k, c in key.items()]
    return (docs.join(mix.filter("__mix_copies > 0"), same)
            .withColumn("__mix_row", F.explode(F.sequence(F.lit(1), "__mix_copies"))).select(*docs.columns))
