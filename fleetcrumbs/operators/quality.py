"""Data-quality checks on a breadcrumb batch.  They report and never remove rows.

The message checks take decoded readings (see ``breadcrumb_decode``); the two
batch tests take the cleaned readings before deduplication.  Every check is a
filter or a grouped aggregate with partial aggregation, except the two order
checks, which use the piece-wise scans of :mod:`fleetcrumbs.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.operators.ordered import in_ranges, with_group_neighbours, with_neighbours

REQUIRED_FIELDS = ("EVENT_NO_TRIP", "VEHICLE_ID", "ACT_TIME", "OPD_DATE")
ACT_TIME_MIN = 0
ACT_TIME_MAX = 97_200  # 03:00 of the next day


def check_required(decoded: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """One row per required field that is null somewhere: ``field, n_null``."""
    counts = decoded.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    long = counts.unpivot([], list(fields), "field", "n_null")
    return long.where(F.col("n_null") > 0).select("field", F.col("n_null").cast("bigint"))


def act_time_outside(lo: int = ACT_TIME_MIN, hi: int = ACT_TIME_MAX) -> Column:
    return (F.col("ACT_TIME") < lo) | (F.col("ACT_TIME") > hi)


def negative_meters() -> Column:
    return F.col("METERS") < 0


def bad_hdop() -> Column:
    return F.col("GPS_HDOP") <= 0


def zero_gps() -> Column:
    return (F.col("GPS_LATITUDE") == 0) & (F.col("GPS_LONGITUDE") == 0)


# A row rule: its name, the test a failing reading meets, and the value reported.
RowRule = tuple[str, Column, Column]


def row_rules() -> list[RowRule]:
    """The message checks of the validation report, in report order."""
    return [("check_act_time", act_time_outside(), F.col("ACT_TIME")),
            ("check_meters", negative_meters(), F.col("METERS")),
            ("check_hdop", bad_hdop(), F.col("GPS_HDOP")),
            ("check_zero_gps", zero_gps(), F.lit(None).cast("string"))]


def check_act_time(decoded: DataFrame, lo: int = ACT_TIME_MIN, hi: int = ACT_TIME_MAX) -> DataFrame:
    """Readings whose ACT_TIME lies outside ``[lo, hi]``; nulls are not reported."""
    return decoded.where(act_time_outside(lo, hi)).select("ingest_seq", F.col("ACT_TIME").alias("act_time"))


def check_meters(decoded: DataFrame) -> DataFrame:
    """Readings with a negative cumulative distance."""
    return decoded.where(negative_meters()).select("ingest_seq", F.col("METERS").alias("meters"))


def check_hdop(decoded: DataFrame) -> DataFrame:
    """Readings whose horizontal dilution of precision is not positive."""
    return decoded.where(bad_hdop()).select("ingest_seq", F.col("GPS_HDOP").alias("hdop"))


def check_zero_gps(decoded: DataFrame) -> DataFrame:
    """Readings at latitude 0 and longitude 0."""
    return decoded.where(zero_gps()).select("ingest_seq")


def check_monotonic_meters(decoded: DataFrame, ranges: int | None = None) -> DataFrame:
    """Trips whose METERS ever falls, in ``(ACT_TIME nulls last, ingest_seq)`` order.

    A null METERS fails its trip; equal consecutive values pass.
    """
    trips = decoded.where(F.col("EVENT_NO_TRIP").isNotNull()).select(
        "EVENT_NO_TRIP", "ingest_seq", "ACT_TIME", "METERS", F.col("ACT_TIME").isNull().alias("__untimed"))
    order = ["__untimed", "ACT_TIME", "ingest_seq"]
    nb = with_group_neighbours(trips, ["EVENT_NO_TRIP"], order, ["METERS"], ranges)
    bad = F.col("METERS").isNull() | (F.col("METERS") < F.col("prev_METERS"))
    return (nb.groupBy("EVENT_NO_TRIP")
            .agg(F.bool_or(F.coalesce(bad, F.lit(False))).alias("fails"))
            .where("fails")
            .select(F.col("EVENT_NO_TRIP").alias("trip_id")))


def check_one_vehicle(decoded: DataFrame) -> DataFrame:
    """Trips reported by more than one distinct non-null vehicle."""
    return (decoded.where(F.col("EVENT_NO_TRIP").isNotNull())
            .groupBy("EVENT_NO_TRIP")
            .agg(F.count_distinct("VEHICLE_ID").alias("n_vehicles"))
            .where(F.col("n_vehicles") > 1)
            .select(F.col("EVENT_NO_TRIP").alias("trip_id"), F.col("n_vehicles").cast("bigint")))


def check_time_uniformity(spark: SparkSession, cleaned: DataFrame,
                          tolerance: float = 0.2) -> DataFrame:
    """Spread of cleaned readings over 24 hourly bins of ACT_TIME in ``[0, 86400]``.

    86400 counts in the last bin and empty bins count as 0.  ``skewed`` when the
    population standard deviation of the counts exceeds ``tolerance`` x mean.
    """
    in_day = cleaned.where(F.col("ACT_TIME").between(0, 86400))
    counts = (in_day.groupBy(F.least(F.floor(F.col("ACT_TIME") / 3600), F.lit(23)).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    bins = spark.range(24).select(F.col("id").alias("bin"))
    full = bins.join(counts, on="bin", how="left").select(F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    stats = full.agg(F.avg("n").alias("mean_count"), F.stddev_pop("n").alias("std_count"))
    return stats.select(
        "mean_count", "std_count",
        F.coalesce(F.col("std_count") > F.lit(tolerance) * F.col("mean_count"), F.lit(False)).alias("skewed"))


def check_trip_runs(cleaned: DataFrame, ranges: int | None = None) -> DataFrame:
    """Runs of equal trip id in ``(tstamp, trip_id, ingest_seq)`` order versus distinct trips.

    ``interleaved`` when the run count differs from the trip count.  The batch
    order is scanned in ``ranges`` of equal row counts, however many readings a minute has.
    """
    order = ["tstamp", "trip_id", "ingest_seq"]
    nb = with_neighbours(in_ranges(cleaned.select(*order), order, ranges), group=[], piece=["range_no"], order=order,
                         values=["trip_id"])
    starts = ~F.col("has_prev") | (F.col("prev_trip_id") != F.col("trip_id"))
    both = nb.agg(F.count_if(starts).alias("n_runs"), F.count_distinct("trip_id").alias("n_trips"))
    return both.select(
        F.col("n_runs").cast("bigint"), F.col("n_trips").cast("bigint"),
        (F.col("n_runs") != F.col("n_trips")).alias("interleaved"))


def validation_report(decoded: DataFrame, extra_rules: Sequence[RowRule] = ()) -> DataFrame:
    """Findings of the seven message and trip checks in one table.

    ``rule`` names the check, ``scope`` is field, trip or message, ``item`` the
    field name, trip id or message number, ``observed`` the reported value.
    Each check is its own branch of one union, so none can stop another; the
    row rules, with any ``extra_rules``, share one pass over the readings.
    """
    def text(c):
        return F.col(c).cast("string")

    parts = [
        check_required(decoded).select(F.lit("check_required").alias("rule"), F.lit("field").alias("scope"),
                                       F.col("field").alias("item"), text("n_null").alias("observed")),
        row_findings(decoded, row_rules() + list(extra_rules)),
        check_monotonic_meters(decoded).select(F.lit("check_monotonic_meters"), F.lit("trip"), text("trip_id"),
                                               F.lit(None).cast("string")),
        check_one_vehicle(decoded).select(F.lit("check_one_vehicle"), F.lit("trip"), text("trip_id"),
                                          text("n_vehicles")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def row_findings(decoded: DataFrame, rules: Sequence[RowRule] | None = None) -> DataFrame:
    """Message findings of every row rule in one pass over the readings.

    Each row yields one finding per rule it fails (a null test passes), as
    ``rule, scope, item, observed`` with ``item`` the message number.
    """
    rules = row_rules() if rules is None else rules
    found = F.array(*[F.when(test, F.struct(F.lit(name).alias("rule"), observed.cast("string").alias("observed")))
                      for name, test, observed in rules])
    return (decoded.select("ingest_seq", F.explode(F.array_compact(found)).alias("__f"))
            .select(F.col("__f.rule").alias("rule"), F.lit("message").alias("scope"),
                    F.col("ingest_seq").cast("string").alias("item"), F.col("__f.observed").alias("observed")))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from fleetcrumbs.operators.clean import CLEAN_READINGS_SQL
    from fleetcrumbs.sources.messages import DECODED_READINGS_SQL
    d = f"({DECODED_READINGS_SQL})"
    required = " UNION ALL ".join(
        f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS n_null FROM {d}"
        for f in REQUIRED_FIELDS)
    required = f"SELECT * FROM ({required}) WHERE n_null > 0"
    act = (f"SELECT ingest_seq, ACT_TIME AS act_time FROM {d} "
           f"WHERE ACT_TIME < {ACT_TIME_MIN} OR ACT_TIME > {ACT_TIME_MAX}")
    meters = f"SELECT ingest_seq, METERS AS meters FROM {d} WHERE METERS < 0"
    hdop = f"SELECT ingest_seq, GPS_HDOP AS hdop FROM {d} WHERE GPS_HDOP <= 0"
    zero = f"SELECT ingest_seq FROM {d} WHERE GPS_LATITUDE = 0 AND GPS_LONGITUDE = 0"
    mono = (f"SELECT EVENT_NO_TRIP AS trip_id FROM (SELECT EVENT_NO_TRIP, METERS, lag(METERS) OVER "
            f"(PARTITION BY EVENT_NO_TRIP ORDER BY ACT_TIME ASC NULLS LAST, ingest_seq) AS pm FROM {d} "
            f"WHERE EVENT_NO_TRIP IS NOT NULL) GROUP BY EVENT_NO_TRIP "
            f"HAVING bool_or(METERS IS NULL OR coalesce(METERS < pm, FALSE))")
    one = (f"SELECT EVENT_NO_TRIP AS trip_id, count(DISTINCT VEHICLE_ID) AS n_vehicles FROM {d} "
           f"WHERE EVENT_NO_TRIP IS NOT NULL GROUP BY EVENT_NO_TRIP HAVING count(DISTINCT VEHICLE_ID) > 1")
    c = f"({CLEAN_READINGS_SQL})"
    uniform = (f"SELECT avg(n) AS mean_count, stddev_pop(n) AS std_count, "
               f"coalesce(stddev_pop(n) > 0.2 * avg(n), FALSE) AS skewed FROM ("
               f"SELECT b.bin, CAST(coalesce(x.n, 0) AS DOUBLE) AS n FROM range(24) b(bin) LEFT JOIN "
               f"(SELECT least(floor(ACT_TIME / 3600), 23) AS bin, count(*) AS n FROM {c} "
               f"WHERE ACT_TIME BETWEEN 0 AND 86400 GROUP BY 1) x ON b.bin = x.bin)")
    runs = (f"SELECT count(*) FILTER (WHERE p IS NULL OR p <> trip_id) AS n_runs, "
            f"count(DISTINCT trip_id) AS n_trips, "
            f"count(*) FILTER (WHERE p IS NULL OR p <> trip_id) <> count(DISTINCT trip_id) AS interleaved "
            f"FROM (SELECT trip_id, lag(trip_id) OVER (ORDER BY tstamp, trip_id, ingest_seq) AS p FROM {c})")
    report = " UNION ALL ".join([
        f"SELECT 'check_required' AS rule, 'field' AS scope, field AS item, "
        f"CAST(n_null AS VARCHAR) AS observed FROM ({required})",
        f"SELECT 'check_act_time', 'message', CAST(ingest_seq AS VARCHAR), CAST(act_time AS VARCHAR) FROM ({act})",
        f"SELECT 'check_meters', 'message', CAST(ingest_seq AS VARCHAR), CAST(meters AS VARCHAR) FROM ({meters})",
        f"SELECT 'check_hdop', 'message', CAST(ingest_seq AS VARCHAR), CAST(hdop AS VARCHAR) FROM ({hdop})",
        f"SELECT 'check_zero_gps', 'message', CAST(ingest_seq AS VARCHAR), NULL FROM ({zero})",
        f"SELECT 'check_monotonic_meters', 'trip', CAST(trip_id AS VARCHAR), NULL FROM ({mono})",
        f"SELECT 'check_one_vehicle', 'trip', CAST(trip_id AS VARCHAR), CAST(n_vehicles AS VARCHAR) FROM ({one})",
    ])
    return required, act, meters, hdop, zero, mono, one, uniform, runs, report


(REQUIRED_NULLS_SQL, ACT_TIME_OUTLIERS_SQL, NEGATIVE_METERS_SQL, BAD_HDOP_SQL, ZERO_GPS_SQL,
 FALLING_METERS_SQL, SHARED_TRIPS_SQL, HOURLY_SPREAD_SQL, TRIP_RUNS_SQL, FINDINGS_SQL) = _sql()
