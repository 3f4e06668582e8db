"""Shaping cleaned readings into the stored tables: projections, keep-first, anti joins.

Keep-first is written as a grouped ``min_by`` rather than a ranking window:
the aggregate combines partially before the shuffle, so a key repeated a
great many times (a burst of redeliveries) is reduced on the map side instead
of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.schemas import BREADCRUMB_COLUMNS, STOP_EVENT_COLUMNS, TRIP_COLUMNS

ROUTE_PLACEHOLDER = -1
DIRECTION_PLACEHOLDER = "0"


def breadcrumb_projection(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings as breadcrumb rows, ``ingest_seq`` carried for ordering."""
    return cleaned.select("ingest_seq", *BREADCRUMB_COLUMNS)


def trip_projection(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings as trip rows with placeholder route and direction."""
    return cleaned.select(
        "ingest_seq", "trip_id",
        F.lit(ROUTE_PLACEHOLDER).cast("bigint").alias("route_id"),
        "vehicle_id", "service_key",
        F.lit(DIRECTION_PLACEHOLDER).alias("direction"))


def dedupe_trips(cleaned: DataFrame) -> DataFrame:
    """One trip row per trip, from its reading with the smallest ``(tstamp, ingest_seq)``."""
    first = F.min_by(F.struct("vehicle_id", "service_key"), F.struct("tstamp", "ingest_seq"))
    return (cleaned.groupBy("trip_id").agg(first.alias("__first"))
            .select("trip_id",
                    F.lit(ROUTE_PLACEHOLDER).cast("bigint").alias("route_id"),
                    F.col("__first.vehicle_id").alias("vehicle_id"),
                    F.col("__first.service_key").alias("service_key"),
                    F.lit(DIRECTION_PLACEHOLDER).alias("direction")))


def dedupe_breadcrumbs(cleaned: DataFrame) -> DataFrame:
    """One point per ``(tstamp, trip_id)``: the first delivered, values unchanged."""
    first = F.min_by(F.struct("ingest_seq", "latitude", "longitude", "speed"), F.col("ingest_seq"))
    return (cleaned.groupBy("tstamp", "trip_id").agg(first.alias("__first"))
            .select(F.col("__first.ingest_seq").alias("ingest_seq"), "tstamp",
                    F.col("__first.latitude").alias("latitude"),
                    F.col("__first.longitude").alias("longitude"),
                    F.col("__first.speed").alias("speed"), "trip_id"))


def referential_filter(points: DataFrame, load_trips: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Points whose trip is among the load's trips or the stored trips (the foreign key)."""
    known = load_trips.select("trip_id").unionByName(stored_trips.select("trip_id"))
    return points.join(known, on="trip_id", how="left_semi").select(*points.columns)


def enrich_trips(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Trips with route, service key and direction overwritten from their stop event.

    A matching stop event wins even where its values are null; unmatched trips
    and ``vehicle_id`` are unchanged, and stop events without a trip add no row.
    """
    events = stop_events.select(
        "trip_id", F.lit(True).alias("__matched"),
        F.col("route_number").alias("__route"),
        F.col("service_key").alias("__key"),
        F.col("direction").cast("string").alias("__dir"))
    j = trips.join(events, on="trip_id", how="left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    return j.select(
        "trip_id",
        F.when(hit, F.col("__route")).otherwise(F.col("route_id")).cast("bigint").alias("route_id"),
        "vehicle_id",
        F.when(hit, F.col("__key")).otherwise(F.col("service_key")).alias("service_key"),
        F.when(hit, F.col("__dir")).otherwise(F.col("direction")).alias("direction"))


def first_stop_events(decoded_stops: DataFrame) -> DataFrame:
    """One stop event per trip: the lowest ``ingest_seq`` wins."""
    first = F.min_by(F.struct(*[c for c in STOP_EVENT_COLUMNS if c != "trip_id"]), F.col("ingest_seq"))
    return (decoded_stops.groupBy("trip_id").agg(first.alias("__first"))
            .select("trip_id", *[F.col(f"__first.{c}").alias(c) for c in STOP_EVENT_COLUMNS if c != "trip_id"]))


def trip_insert_new(load_trips: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """The load's trips not yet stored; a stored trip keeps its row."""
    return (load_trips.join(stored_trips.select("trip_id"), on="trip_id", how="left_anti")
            .select(*TRIP_COLUMNS))


def breadcrumb_insert_new(load_points: DataFrame, stored_points: DataFrame) -> DataFrame:
    """The load's points whose ``(tstamp, trip_id)`` is not yet stored.

    Stored copies of a key are combined on the map side first, within the
    shuffle the anti join needs anyway, so a much-repeated key cannot skew it.
    """
    keys = stored_points.select("tstamp", "trip_id").distinct()
    return (load_points.join(keys, on=["tstamp", "trip_id"], how="left_anti")
            .select(*BREADCRUMB_COLUMNS))


def stop_event_insert_new(decoded_stops: DataFrame, stored_events: DataFrame) -> DataFrame:
    """First stop event per trip, for trips without a stored stop event."""
    return (first_stop_events(decoded_stops)
            .join(stored_events.select("trip_id"), on="trip_id", how="left_anti")
            .select(*STOP_EVENT_COLUMNS))


def trip_coverage(trips: DataFrame, points: DataFrame, events: DataFrame) -> DataFrame:
    """Every trip that any of the three stored tables knows, with what each holds of it.

    ``same_vehicle`` is null unless the trip row and the stop event both name a vehicle.  Points are counted before
    the tables meet, so a trip of any length is one row there.
    """
    no, known = F.lit(False), F.lit(True)
    sides = [
        trips.select("trip_id", known.alias("in_trip"), no.alias("in_stop_event"), F.col("vehicle_id").alias("ran"),
                     F.lit(None).cast("bigint").alias("named"), F.lit(0).cast("bigint").alias("n_points")),
        events.select("trip_id", no.alias("in_trip"), known.alias("in_stop_event"), F.lit(None).cast("bigint").alias("ran"),
                      F.col("vehicle_number").alias("named"), F.lit(0).cast("bigint").alias("n_points")),
        points.groupBy("trip_id").agg(F.count("*").alias("n_points")).select(
            "trip_id", no.alias("in_trip"), no.alias("in_stop_event"), F.lit(None).cast("bigint").alias("ran"),
            F.lit(None).cast("bigint").alias("named"), "n_points")]
    return (sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy("trip_id")
            .agg(F.bool_or("in_trip").alias("in_trip"), F.bool_or("in_stop_event").alias("in_stop_event"),
                 F.sum("n_points").alias("n_points"), (F.max("ran") == F.max("named")).alias("same_vehicle")))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from fleetcrumbs.operators.clean import CLEAN_READINGS_SQL
    from fleetcrumbs.sources.messages import STOP_DECODED_SQL
    c = f"({CLEAN_READINGS_SQL})"
    projection = f"SELECT ingest_seq, tstamp, latitude, longitude, speed, trip_id FROM {c}"
    trip_rows = (f"SELECT ingest_seq, trip_id, CAST(-1 AS BIGINT) AS route_id, vehicle_id, service_key, "
                 f"'0' AS direction FROM {c}")
    trips = (f"SELECT trip_id, CAST(-1 AS BIGINT) AS route_id, vehicle_id, service_key, '0' AS direction "
             f"FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY tstamp, ingest_seq) AS rn "
             f"FROM {c}) WHERE rn = 1")
    points = (f"SELECT ingest_seq, tstamp, latitude, longitude, speed, trip_id "
              f"FROM (SELECT *, row_number() OVER (PARTITION BY tstamp, trip_id ORDER BY ingest_seq) AS rn "
              f"FROM {c}) WHERE rn = 1")
    referential = (f"SELECT * FROM ({points}) WHERE trip_id IN "
                   f"(SELECT trip_id FROM ({trips}) UNION SELECT trip_id FROM trip)")
    new_trips = f"SELECT * FROM ({trips}) t WHERE t.trip_id NOT IN (SELECT trip_id FROM trip)"
    new_points = (f"SELECT p.tstamp, p.latitude, p.longitude, p.speed, p.trip_id FROM ({points}) p "
                  f"ANTI JOIN breadcrumb b ON p.tstamp = b.tstamp AND p.trip_id = b.trip_id")
    first_stops = (f"SELECT trip_id, vehicle_number, route_number, service_key, direction "
                   f"FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_seq) AS rn "
                   f"FROM ({STOP_DECODED_SQL})) WHERE rn = 1")
    new_stops = (f"SELECT * FROM ({first_stops}) s WHERE s.trip_id NOT IN (SELECT trip_id FROM stop_event)")
    enrich = ("SELECT t.trip_id, CASE WHEN s.trip_id IS NOT NULL THEN s.route_number ELSE t.route_id END "
              "AS route_id, t.vehicle_id, CASE WHEN s.trip_id IS NOT NULL THEN s.service_key ELSE "
              "t.service_key END AS service_key, CASE WHEN s.trip_id IS NOT NULL THEN "
              "CAST(s.direction AS VARCHAR) ELSE t.direction END AS direction "
              "FROM {trips} t LEFT JOIN {events} s ON t.trip_id = s.trip_id")
    return (projection, trip_rows, trips, points, referential, new_trips, new_points, first_stops,
            new_stops, enrich)


(BREADCRUMB_ROWS_SQL, TRIP_ROWS_SQL, LOAD_TRIPS_SQL, LOAD_POINTS_SQL, KNOWN_TRIP_POINTS_SQL,
 NEW_TRIPS_SQL, NEW_POINTS_SQL, FIRST_STOP_EVENTS_SQL, NEW_STOP_EVENTS_SQL, _ENRICH_TEMPLATE) = _sql()

ENRICHED_TRIPS_SQL = _ENRICH_TEMPLATE.format(trips="trip", events="stop_event")
ENRICHED_TRIP_VIEW_SQL = _ENRICH_TEMPLATE.format(
    trips=f"(SELECT * FROM trip UNION ALL SELECT * FROM ({NEW_TRIPS_SQL}))",
    events=f"(SELECT * FROM stop_event UNION ALL SELECT * FROM ({NEW_STOP_EVENTS_SQL}))")

TRIP_COVERAGE_SQL = """
SELECT trip_id, t.trip_id IS NOT NULL AS in_trip, e.trip_id IS NOT NULL AS in_stop_event,
       coalesce(n, 0) AS n_points, vehicle_id = vehicle_number AS same_vehicle
FROM trip t FULL JOIN stop_event e USING (trip_id)
FULL JOIN (SELECT trip_id, count(*) AS n FROM breadcrumb GROUP BY trip_id) b USING (trip_id)
"""
