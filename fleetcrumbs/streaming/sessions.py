"""Idle-gap sessions: each vehicle's messages grouped until 180 s pass without one.

A gap of exactly the limit stays in the session.  The batch form scans each
vehicle's arrival order piece-wise (an hour of arrivals per piece), so the
one vehicle that reports every second is spread over many tasks.  The
streaming form sessionizes each micro-batch the same way and carries one open
session per vehicle between batches, so a drained stream equals the batch
(a session window would hold the last session of each vehicle back until
later data moved the watermark past it).
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.operators.ordered import with_forward_fill, with_neighbours
from fleetcrumbs.session import staged
from fleetcrumbs.sources.messages import breadcrumb_decode

GAP_SECONDS = 180
_PIECE_MICROS = 3_600_000_000


def idle_gap_batches(decoded: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions per vehicle: ``vehicle_id, session_start, session_last, n_messages``."""
    rows = (decoded.where(F.col("VEHICLE_ID").isNotNull())
            .select(F.col("VEHICLE_ID").alias("vehicle_id"), "arrival_ts", "ingest_seq",
                    F.floor(F.unix_micros("arrival_ts") / F.lit(_PIECE_MICROS)).alias("__piece")))
    order = ["arrival_ts", "ingest_seq"]
    nb = with_neighbours(rows, group=["vehicle_id"], piece=["__piece"], order=order,
                         values=["arrival_ts"])
    gap = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    starts = ~F.col("has_prev") | (gap > F.lit(gap_seconds * 1_000_000))
    flagged = nb.select("vehicle_id", "arrival_ts", "ingest_seq", "__piece",
                        F.when(starts, F.col("arrival_ts")).alias("__start"))
    filled = with_forward_fill(flagged, group=["vehicle_id"], piece=["__piece"], order=order,
                               value="__start", out="session_start", backfill_with_first=False)
    return (filled.groupBy("vehicle_id", "session_start")
            .agg(F.max("arrival_ts").alias("session_last"),
                 F.count(F.lit(1)).cast("bigint").alias("n_messages")))


def _merge_with_open(new: DataFrame, open_prev: DataFrame | None, gap_seconds: int) -> DataFrame:
    """Join each vehicle's open session from earlier batches to its first new session.

    Sessions within one batch are already more than a gap apart, so only the
    first new session of a vehicle can continue the open one.
    """
    if open_prev is None:
        return new
    first = new.groupBy("vehicle_id").agg(F.min("session_start").alias("__first"))
    prev = (open_prev.select("vehicle_id", F.col("session_start").alias("__p_start"),
                             F.col("session_last").alias("__p_last"), F.col("n_messages").alias("__p_n"))
            .join(first, "vehicle_id"))
    joins = (F.unix_micros("__first") - F.unix_micros("__p_last")) <= F.lit(gap_seconds * 1_000_000)
    cont = prev.where(joins).select("vehicle_id", "__first", "__p_start", "__p_n")
    j = new.join(cont, on=[new.vehicle_id == cont.vehicle_id, new.session_start == cont.__first], how="left")
    merged = F.col("__p_start").isNotNull()
    return j.select(new.vehicle_id,
                    F.when(merged, F.col("__p_start")).otherwise(new.session_start).alias("session_start"),
                    new.session_last,
                    (new.n_messages + F.coalesce(F.col("__p_n"), F.lit(0))).cast("bigint").alias("n_messages"))


def session_stream(spark: SparkSession, messages: DataFrame, out_folder: str, checkpoint: str,
                   gap_seconds: int = GAP_SECONDS, available_now: bool = True):
    """Keep sessions up to date from a message stream, open ones included.

    Each micro-batch is sessionized with :func:`idle_gap_batches`; its first
    session per vehicle continues that vehicle's open session when the gap
    allows.  Updated sessions are appended to ``<out_folder>/log`` under the
    batch's epoch, and the last session of each vehicle is appended to
    ``<out_folder>/open`` under the same epoch (one row per vehicle, the only
    state carried between batches).  Nothing is overwritten: a replayed epoch
    writes a newer attempt and readers take the latest.  ``latest_sessions`` reads the current sessions back, so a
    drained stream gives the batch result.  Arrivals are taken to be in order
    per vehicle: a session only ever grows at its end.
    """
    log_path, open_path = f"{out_folder}/log", f"{out_folder}/open"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = idle_gap_batches(breadcrumb_decode(batch), gap_seconds)
        open_prev = _open_before(spark, open_path, epoch_id)
        sessions = staged(_merge_with_open(new, open_prev, gap_seconds), "sessions")
        attempt = f"{time.time_ns():020d}"
        (sessions.withColumn("epoch", F.lit(epoch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("epoch").parquet(log_path))
        latest = sessions.groupBy("vehicle_id").agg(
            F.max_by(F.struct("session_start", "session_last", "n_messages"), F.col("session_start")).alias("s"))
        current = latest.select("vehicle_id", "s.*")
        if open_prev is not None:
            current = current.unionByName(open_prev.join(current.select("vehicle_id"), "vehicle_id", "left_anti"))
        (current.withColumn("epoch", F.lit(epoch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("epoch").parquet(open_path))

    writer = (messages.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest_attempts(df: DataFrame) -> DataFrame:
    """Rows of the latest attempt of each epoch (a replayed epoch writes a newer one)."""
    last = df.groupBy("epoch").agg(F.max("attempt").alias("__last"))
    return df.join(last, "epoch").where(F.col("attempt") == F.col("__last")).drop("__last")


def _open_before(spark: SparkSession, open_path: str, epoch_id: int) -> DataFrame | None:
    """The open sessions as left by the latest epoch before ``epoch_id`` (None at the start)."""
    try:
        states = spark.read.parquet(open_path).where(F.col("epoch") < epoch_id)
    except AnalysisException:
        return None
    latest = states.agg(F.max("epoch")).first()[0]
    if latest is None:
        return None
    return (_latest_attempts(states.where(F.col("epoch") == latest))
            .select("vehicle_id", "session_start", "session_last", "n_messages"))


def latest_sessions(spark: SparkSession, out_folder: str) -> DataFrame:
    """Current sessions from the update log: the last update of each session."""
    log = _latest_attempts(spark.read.parquet(f"{out_folder}/log"))
    latest = F.max_by(F.struct("session_last", "n_messages"), F.col("epoch"))
    return (log.groupBy("vehicle_id", "session_start").agg(latest.alias("__s"))
            .select("vehicle_id", "session_start", F.col("__s.session_last").alias("session_last"),
                    F.col("__s.n_messages").alias("n_messages")))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from fleetcrumbs.sources.messages import DECODED_READINGS_SQL
    return f"""
WITH d AS (SELECT VEHICLE_ID AS vehicle_id, arrival_ts, ingest_seq FROM ({DECODED_READINGS_SQL})
           WHERE VEHICLE_ID IS NOT NULL),
g AS (SELECT *, lag(arrival_ts) OVER (PARTITION BY vehicle_id ORDER BY arrival_ts, ingest_seq) AS p FROM d),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(arrival_ts) - epoch_us(p) > {GAP_SECONDS * 1_000_000}
                    THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY arrival_ts, ingest_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT vehicle_id, min(arrival_ts) AS session_start, max(arrival_ts) AS session_last, count(*) AS n_messages
FROM s GROUP BY vehicle_id, sid
"""


IDLE_GAP_SESSIONS_SQL = _sql()
