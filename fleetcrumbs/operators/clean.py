"""Cleaning derived breadcrumbs: the speed cap, coordinate and identity filters, rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SPEED = 80.0  # metres per second


def passes_speed_cap(max_speed: float = MAX_SPEED) -> Column:
    """Speed at most ``max_speed``: negative speeds pass, null speeds fail.

    Readings without a trip have no speed and are not tested here.
    """
    return F.coalesce(F.col("EVENT_NO_TRIP").isNull() | (F.col("speed") <= F.lit(max_speed)),
                      F.lit(False))


def has_gps() -> Column:
    """Both coordinates present; (0, 0) counts as present."""
    return F.col("GPS_LATITUDE").isNotNull() & F.col("GPS_LONGITUDE").isNotNull()


def loadable() -> Column:
    """A reading with a trip and a timestamp, the keys of the stored tables."""
    return F.col("EVENT_NO_TRIP").isNotNull() & F.col("tstamp").isNotNull()


def speed_cap(derived: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Readings with a trip whose speed is at most ``max_speed``."""
    return derived.where(F.col("EVENT_NO_TRIP").isNotNull() & passes_speed_cap(max_speed))


def drop_null_gps(readings: DataFrame) -> DataFrame:
    """Readings with both coordinates."""
    return readings.where(has_gps())


def clean_points(derived: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """The readings a load stages: under the cap, with coordinates, trip and timestamp.

    Repeated readings stay; deduplication comes later.
    """
    return (derived.where(passes_speed_cap(max_speed) & has_gps() & loadable())
            .select("ingest_seq",
                    F.col("EVENT_NO_TRIP").alias("trip_id"),
                    F.col("VEHICLE_ID").alias("vehicle_id"),
                    "tstamp",
                    F.col("GPS_LATITUDE").alias("latitude"),
                    F.col("GPS_LONGITUDE").alias("longitude"),
                    "speed", "service_key", "ACT_TIME"))


def clean_rejects(derived: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Keys of readings that pass the cap and coordinate filters but lack a trip or timestamp."""
    reason = (F.when(F.col("EVENT_NO_TRIP").isNull(), F.lit("null_trip"))
              .when(F.col("tstamp").isNull(), F.lit("null_tstamp")))
    return (derived.where(passes_speed_cap(max_speed) & has_gps() & ~loadable())
            .select("ingest_seq", reason.alias("reason")))


def crumb_rejects(messages: DataFrame, undecodable: DataFrame, derived: DataFrame,
                  max_speed: float = MAX_SPEED) -> DataFrame:
    """Messages that cannot be loaded, with their text unchanged.

    Undecodable messages already carry their text.  The derived readings do
    not (the text is dropped before the ordered scans so it is not shuffled),
    so the few cleaned rejects get theirs back by a join on ``ingest_seq``.
    """
    refused = undecodable.select("ingest_seq", F.lit("undecodable").alias("reason"), "value")
    keyed = clean_rejects(derived, max_speed)
    texts = keyed.join(messages.select("ingest_seq", "value"), on="ingest_seq", how="inner")
    return refused.unionByName(texts.select("ingest_seq", "reason", "value"))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from fleetcrumbs.operators.derive import DERIVED_READINGS_SQL
    from fleetcrumbs.sources.messages import DECODED_READINGS_SQL, UNDECODABLE_MESSAGES_SQL
    cap = f"(EVENT_NO_TRIP IS NULL OR speed <= {MAX_SPEED})"
    gps = "(GPS_LATITUDE IS NOT NULL AND GPS_LONGITUDE IS NOT NULL)"
    keys = "(EVENT_NO_TRIP IS NOT NULL AND tstamp IS NOT NULL)"
    capped = (f"SELECT ingest_seq, EVENT_NO_TRIP AS trip_id, speed FROM ({DERIVED_READINGS_SQL}) "
              f"WHERE EVENT_NO_TRIP IS NOT NULL AND speed <= {MAX_SPEED}")
    no_gps = (f"SELECT ingest_seq, GPS_LATITUDE AS latitude, GPS_LONGITUDE AS longitude "
              f"FROM ({DECODED_READINGS_SQL}) WHERE {gps}")
    cleaned = (f"SELECT ingest_seq, EVENT_NO_TRIP AS trip_id, VEHICLE_ID AS vehicle_id, tstamp, "
               f"GPS_LATITUDE AS latitude, GPS_LONGITUDE AS longitude, speed, service_key, ACT_TIME "
               f"FROM ({DERIVED_READINGS_SQL}) WHERE {cap} AND {gps} AND {keys}")
    rejects = (f"SELECT ingest_seq, 'undecodable' AS reason, value FROM ({UNDECODABLE_MESSAGES_SQL}) "
               f"UNION ALL "
               f"SELECT d.ingest_seq, CASE WHEN d.EVENT_NO_TRIP IS NULL THEN 'null_trip' ELSE 'null_tstamp' END, "
               f"m.value FROM ({DERIVED_READINGS_SQL}) d JOIN crumb_messages m USING (ingest_seq) "
               f"WHERE {cap} AND {gps} AND NOT {keys}")
    return capped, no_gps, cleaned, rejects


SPEED_CAPPED_SQL, WITH_GPS_SQL, CLEAN_READINGS_SQL, CRUMB_REJECTS_SQL = _sql()
CLEAN_POINTS_SQL = (f"SELECT ingest_seq, trip_id, vehicle_id, tstamp, latitude, longitude, speed, "
                    f"service_key FROM ({CLEAN_READINGS_SQL})")
