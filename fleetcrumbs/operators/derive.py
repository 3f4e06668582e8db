"""Derived columns of decoded breadcrumbs: operating date, timestamp, speed, service day.

The batch is one DataFrame of decoded messages (see
:func:`fleetcrumbs.sources.messages.breadcrumb_decode`); ``ingest_seq`` gives
its arrival order.  Order-dependent steps use the piece-wise scans of
:mod:`fleetcrumbs.operators.ordered`, so neither a whole batch nor a whole
trip has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.functions.timecols import (clock_micros, event_timestamp,
                                            operating_date, service_day)
from fleetcrumbs.operators.ordered import coarse_range, with_forward_fill, with_group_neighbours
from fleetcrumbs.session import staged

# Rows per piece of the arrival-order scan that fills missing dates.
FILL_PIECE_ROWS = 1 << 15


def parse_operating_date(decoded: DataFrame) -> DataFrame:
    """Add ``op_date`` parsed from ``OPD_DATE``; null without ':' or when unreadable."""
    return decoded.withColumn("op_date", operating_date(F.col("OPD_DATE")))


def fill_operating_date(parsed: DataFrame, piece_rows: int = FILL_PIECE_ROWS) -> DataFrame:
    """Fill null ``op_date`` over the whole batch in ``ingest_seq`` order.

    A null takes the nearest earlier non-null date, across trips and vehicles;
    nulls before the first date take the batch's first date.  Adds ``filled``
    (the date was missing).  The scan runs in pieces of ``piece_rows``
    consecutive sequence numbers, over the numbers and dates alone; the dates it finds are
    written once and joined to the readings that miss theirs.  Other readings stay where they are.
    """
    dates = parsed.select(F.col("ingest_seq").alias("__seq"), F.col("op_date").alias("__raw"),
                          F.floor(F.col("ingest_seq") / F.lit(piece_rows)).alias("__fill_piece"))
    scanned = with_forward_fill(dates, group=[], piece=["__fill_piece"], order=["__seq"],
                                value="__raw", out="__date", coarse=[coarse_range("__fill_piece")])
    found = staged(scanned.where("__raw IS NULL").groupBy("__seq").agg(F.max("__date").alias("__date")), "filled-dates")
    others = [c for c in parsed.columns if c != "op_date"]
    dated = parsed.where("op_date IS NOT NULL").select(*others, "op_date", F.lit(False).alias("filled"))
    missing = parsed.where("op_date IS NULL").select(*others)
    return dated.unionByName(missing.join(found, F.col("ingest_seq").eqNullSafe(F.col("__seq")), "left")
                             .select(*others, F.col("__date").alias("op_date"), F.lit(True).alias("filled")))


def fill_date_within(parsed: DataFrame, share: Sequence[str] = ("VEHICLE_ID",), piece_rows: int = FILL_PIECE_ROWS) -> DataFrame:
    """Fill null ``op_date`` only from readings that have the same values in the columns ``share``.

    Otherwise as :func:`fill_operating_date`.  Missing values are equal here, and without a date in its group a reading keeps null.
    """
    pieced = (parsed.withColumnRenamed("op_date", "__op_date_raw")
              .withColumn("__share", F.to_json(F.struct(F.lit(0).alias("_"), *share)))
              .withColumn("__fill_piece", F.floor(F.col("ingest_seq") / F.lit(piece_rows))))
    filled = with_forward_fill(pieced, group=["__share"], piece=["__fill_piece"], order=["ingest_seq"],
                               value="__op_date_raw", out="op_date", coarse=[coarse_range("__fill_piece")])
    return (filled.withColumn("filled", F.col("__op_date_raw").isNull() & F.col("op_date").isNotNull())
            .drop("__op_date_raw", "__fill_piece", "__share"))


def derive_timestamp(dated: DataFrame) -> DataFrame:
    """Add ``tstamp`` = midnight of ``op_date`` + ``ACT_TIME`` seconds (zone-less)."""
    return dated.withColumn("tstamp", event_timestamp(F.col("op_date"), F.col("ACT_TIME")))


def _event_second(ts):
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400
            + F.floor(clock_micros(ts) / F.lit(1_000_000)))


def derive_speed(stamped: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``speed`` in metres per second from consecutive readings of each trip.

    Per non-null ``EVENT_NO_TRIP`` in ``(tstamp nulls last, ingest_seq)`` order:
    ``dMETERS / dACT_TIME`` when the time step is positive (null if either
    METERS is null), otherwise 0.0.  The first reading takes the second's
    speed and a lone reading gets 0.0.  Rows without a trip get null.  Very long trips, or all trips
    if ``ranges`` is given, are cut into ranges of equal row counts, however many readings a minute has.
    """
    has_trip = F.col("EVENT_NO_TRIP").isNotNull()
    order = ["__undated", "tstamp", "ingest_seq"]
    trips = stamped.where(has_trip).withColumn("__undated", F.col("tstamp").isNull())
    nb = with_group_neighbours(trips, ["EVENT_NO_TRIP"], order, ["ACT_TIME", "METERS"], ranges)

    def step(t0, m0, t1, m1):
        dt = F.call_function("try_subtract", t1, t0)
        return F.when(dt > 0, (m1 - m0) / dt).otherwise(F.lit(0.0))

    from_prev = step(F.col("prev_ACT_TIME"), F.col("prev_METERS"), F.col("ACT_TIME"), F.col("METERS"))
    to_next = step(F.col("ACT_TIME"), F.col("METERS"), F.col("next_ACT_TIME"), F.col("next_METERS"))
    speed = (F.when(F.col("has_prev"), from_prev)
             .when(F.col("has_next"), to_next)
             .otherwise(F.lit(0.0)))
    with_speed = nb.withColumn("speed", speed).select(*stamped.columns, "speed")
    no_trip = stamped.where(~has_trip).withColumn("speed", F.lit(None).cast("double"))
    return with_speed.unionByName(no_trip)


def derive_service_key(stamped: DataFrame) -> DataFrame:
    """Add ``service_key``: Saturday, Sunday or Weekday by the weekday of ``tstamp``."""
    return stamped.withColumn("service_key", service_day(F.col("tstamp")))


def derive_all(decoded: DataFrame, fill_piece_rows: int = FILL_PIECE_ROWS) -> DataFrame:
    """Date, fill flag, timestamp, speed and service key of every decoded reading.

    ``decoded`` is read several times; give a written table if it is costly.
    """
    parsed = parse_operating_date(decoded)
    dated = fill_operating_date(parsed, fill_piece_rows)
    return derive_service_key(derive_speed(derive_timestamp(dated)))


def event_second(ts):
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ column."""
    return _event_second(ts)


# --- reference SQL (DuckDB) ---------------------------------------------------
# Every decoded reading with its operating date, fill flag, timestamp, speed and
# service day, written with plain whole-batch windows.

def _derived_sql() -> str:
    from fleetcrumbs.sources.messages import DECODED_READINGS_SQL
    return f"""
WITH decoded AS ({DECODED_READINGS_SQL}),
parsed AS (
  SELECT *, CASE WHEN OPD_DATE LIKE '%:%'
                  AND regexp_full_match(split_part(OPD_DATE, ':', 1), '[0-9]{{1,2}}[A-Za-z]{{3}}[0-9]{{4}}')
                 THEN CAST(try_strptime(split_part(OPD_DATE, ':', 1), '%d%b%Y') AS DATE) END AS op_date_raw
  FROM decoded),
dated AS (
  SELECT *,
         coalesce(op_date_raw,
                  last_value(op_date_raw IGNORE NULLS) OVER (ORDER BY ingest_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(op_date_raw IGNORE NULLS) OVER (ORDER BY ingest_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS op_date,
         op_date_raw IS NULL AS filled
  FROM parsed),
stamped AS (SELECT *, CAST(op_date AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp FROM dated),
nb AS (
  SELECT ingest_seq,
         lag(ACT_TIME) OVER w AS pt, lag(METERS) OVER w AS pm,
         lead(ACT_TIME) OVER w AS nt, lead(METERS) OVER w AS nm,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY EVENT_NO_TRIP) AS cnt,
         ACT_TIME AS t, METERS AS m
  FROM stamped WHERE EVENT_NO_TRIP IS NOT NULL
  WINDOW w AS (PARTITION BY EVENT_NO_TRIP ORDER BY tstamp ASC NULLS LAST, ingest_seq)),
speeds AS (
  SELECT ingest_seq,
         CASE WHEN rn > 1 THEN (CASE WHEN t - pt > 0 THEN (m - pm) / (t - pt) ELSE 0.0 END)
              WHEN cnt > 1 THEN (CASE WHEN nt - t > 0 THEN (nm - m) / (nt - t) ELSE 0.0 END)
              ELSE 0.0 END AS speed
  FROM nb)
SELECT s.*, sp.speed,
       CASE WHEN s.tstamp IS NULL THEN NULL
            WHEN dayofweek(s.tstamp) = 6 THEN 'Saturday'
            WHEN dayofweek(s.tstamp) = 0 THEN 'Sunday'
            ELSE 'Weekday' END AS service_key
FROM stamped s LEFT JOIN speeds sp USING (ingest_seq)
"""


DERIVED_READINGS_SQL = _derived_sql()

OPERATING_DATES_SQL = f"SELECT ingest_seq, op_date_raw AS op_date FROM ({DERIVED_READINGS_SQL})"
FILLED_DATES_SQL = f"SELECT ingest_seq, op_date, filled FROM ({DERIVED_READINGS_SQL})"
TIMESTAMPS_SQL = f"SELECT ingest_seq, tstamp FROM ({DERIVED_READINGS_SQL})"
SPEEDS_SQL = (f"SELECT ingest_seq, EVENT_NO_TRIP AS trip_id, speed FROM ({DERIVED_READINGS_SQL}) "
              "WHERE EVENT_NO_TRIP IS NOT NULL")
SERVICE_DAYS_SQL = f"SELECT ingest_seq, service_key FROM ({DERIVED_READINGS_SQL})"
