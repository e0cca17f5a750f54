"""Game score jobs: leaderboards, keyset pages, latest rows, checked appends and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.operators.ordering import distinct_top_k
from tidepool.plans.registry import job
from tidepool.session import new_output_dir
from tidepool.sources.sinks import append_checked
from tidepool.sources.tables import read_table, stream_table

def score_order() -> list:
    """Score descending, then player ascending, then time ascending."""
    return [F.col("score").desc(), F.col("player_id").asc(), F.col("ts").asc()]


def _scored(spark: SparkSession, root: str) -> DataFrame:
    """Score rows with a score; exact repeats are removed by ``distinct_top_k``."""
    return read_table(spark, root, "game_scores", ["player_id", "score", "ts"]).filter(F.col("score").isNotNull())


@job
def leaderboard(spark: SparkSession, root: str, as_of: str = "2025-01-01T00:00:00Z", k: int = 10) -> DataFrame:
    """Top ``k`` score rows of all time and of the last 168, 730 and 8760 hours.

    Each span is its own partial top-k (no window over a whole span, no shuffle of
    every row to drop repeats), and the time and score bounds reach the scan.
    """
    rows = _scored(spark, root)
    t = F.to_timestamp(F.lit(as_of))
    spans = [("all", None), ("168h", 168), ("730h", 730), ("8760h", 8760)]
    out = None
    for name, hours in spans:
        sub = rows if hours is None else rows.filter(F.col("ts") > t - F.make_dt_interval(F.lit(0), F.lit(hours)))
        top = distinct_top_k(sub, "score", score_order(), k, "rank").select(
            F.lit(name).alias("span"), "rank", "player_id", "score", "ts")
        out = top if out is None else out.unionByName(top)
    return out


LEADERBOARD_SQL = """WITH r AS (SELECT DISTINCT player_id, score, ts FROM game_scores WHERE score IS NOT NULL),
s AS (SELECT 'all' AS span, * FROM r
      UNION ALL SELECT '168h', * FROM r WHERE ts > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 168 HOUR
      UNION ALL SELECT '730h', * FROM r WHERE ts > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 730 HOUR
      UNION ALL SELECT '8760h', * FROM r WHERE ts > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 8760 HOUR),
k AS (SELECT span, CAST(row_number() OVER (PARTITION BY span ORDER BY score DESC, player_id, ts) AS INTEGER) AS rank,
        player_id, score, ts FROM s)
SELECT * FROM k WHERE rank <= 10"""


@job
def keyset_page_scores(spark: SparkSession, root: str, cursor=(500000, 0, "1970-01-01T00:00:00Z"),
                       n: int = 25) -> DataFrame:
    """One page of ``n`` rows strictly after ``cursor`` in (score desc, player asc, ts asc)."""
    c_score, c_player, c_ts = cursor
    ts0 = F.to_timestamp(F.lit(c_ts))
    after = ((F.col("score") < c_score)
             | ((F.col("score") == c_score) & ((F.col("player_id") > c_player)
                                               | ((F.col("player_id") == c_player) & (F.col("ts") > ts0)))))
    page = distinct_top_k(_scored(spark, root).filter(after), "score", score_order(), n, "pos")
    return page.select("pos", "player_id", "score", "ts")


KEYSET_PAGE_SCORES_SQL = """WITH r AS (SELECT DISTINCT player_id, score, ts FROM game_scores WHERE score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY score DESC, player_id, ts) AS INTEGER) AS pos, player_id, score, ts FROM r
WHERE score < 500000 OR (score = 500000 AND (player_id > 0 OR (player_id = 0 AND ts > TIMESTAMPTZ '1970-01-01 00:00:00+00')))
ORDER BY pos LIMIT 25"""


@job
def latest_score_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Each player's newest row; at equal times the greater score wins, a null score last."""
    df = read_table(spark, root, "game_scores", ["player_id", "score", "ts"])
    return (df.groupBy("player_id").agg(F.max(F.struct("ts", "score")).alias("r"))
              .select("player_id", "r.ts", "r.score"))


LATEST_SCORE_PER_PLAYER_SQL = """SELECT player_id, ts, score FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ts DESC, score DESC NULLS LAST) AS rn FROM game_scores) WHERE rn = 1"""


@job
def append_scores_checked(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append all score rows to an empty score table, rejecting rows missing a required field."""
    base = out_dir or new_output_dir(spark, "score_append")
    rows = read_table(spark, root, "game_scores", ["player_id", "score", "ts"])
    append_checked(rows, ["player_id", "score", "ts"], f"{base}/scores", f"{base}/rejects")
    return spark.read.parquet(f"{base}/scores")


APPEND_SCORES_CHECKED_SQL = """SELECT player_id, score, ts FROM game_scores WHERE player_id IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL"""


def score_messages(df: DataFrame) -> DataFrame:
    """Rows as UTF-8 JSON messages; a null score is written as JSON null, times as ISO-8601
    instants with their zone."""
    body = F.to_json(F.struct("player_id", "score", "ts"),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return df.select(F.encode(body, "UTF-8").alias("data"))


@job
def publish_score_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream every score row as a JSON message into a file sink, with a checkpoint, and
    read the published messages back."""
    base = out_dir or new_output_dir(spark, "score_messages")
    schema = "player_id bigint, score bigint, ts timestamp"
    stream = stream_table(spark, root, "game_scores", schema)
    q = (score_messages(stream).writeStream.format("parquet").option("path", f"{base}/messages")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{base}/messages")
