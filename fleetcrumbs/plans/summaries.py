"""Summaries of stored trips and routes, for fleet reports next to the maps.

``trip_summary`` walks each trip's points in time order (piece-wise, so one
long trip is spread over many tasks) and adds up the distance between
consecutive points on the WGS84 ellipsoid.  ``route_day_activity`` counts
trips and points per route and calendar day; the trip side is the enriched
trip view, so routes come from stop events where one exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcrumbs.functions.geo import ellipsoid_distance_m
from fleetcrumbs.functions.styles import is_finite
from fleetcrumbs.operators.derive import event_second
from fleetcrumbs.functions.timecols import clock_micros, service_day
from fleetcrumbs.operators.filters import DEFAULT_BOX, ellipsoid_distance_sql, in_box
from fleetcrumbs.operators.ordered import with_neighbours

TRACE_PIECE_SECONDS = 900


def _placed(lat, lon):
    """A usable position: both coordinates present and not the (0, 0) placeholder."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def trip_summary(breadcrumb: DataFrame, piece_seconds: int = TRACE_PIECE_SECONDS) -> DataFrame:
    """Per stored trip: first and last time, points, metres travelled, mean and max speed.

    Distance adds the ellipsoidal distance between consecutive points in
    ``(tstamp, latitude, longitude)`` order, skipping steps from or to a point
    without a usable position.  Speeds are averaged over finite values.
    """
    pts = breadcrumb.select("trip_id", "tstamp", "latitude", "longitude", "speed",
                            F.floor(event_second(F.col("tstamp")) / F.lit(piece_seconds)).alias("__piece"))
    nb = with_neighbours(pts, group=["trip_id"], piece=["__piece"],
                         order=["tstamp", "latitude", "longitude", "speed"], values=["latitude", "longitude"])
    step = F.when(_placed(F.col("latitude"), F.col("longitude"))
                  & _placed(F.col("prev_latitude"), F.col("prev_longitude")),
                  ellipsoid_distance_m(F.col("latitude"), F.col("longitude"),
                                       F.col("prev_latitude"), F.col("prev_longitude")))
    finite = F.when(is_finite(F.col("speed")), F.col("speed"))
    return (nb.groupBy("trip_id")
            .agg(F.min("tstamp").alias("first_tstamp"), F.max("tstamp").alias("last_tstamp"),
                 F.count(F.lit(1)).alias("n_points"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_m"),
                 F.avg(finite).alias("mean_speed"), F.max(finite).alias("max_speed")))


def route_day_activity(breadcrumb: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route and calendar day: trips seen, points, and mean finite speed.

    Points are combined per (trip, day) first, so the join with the trips
    carries one row per trip and day rather than one per point.
    """
    finite = F.when(is_finite(F.col("speed")), F.col("speed"))
    per_trip_day = (breadcrumb.groupBy("trip_id", F.to_date("tstamp").alias("day"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(finite).alias("s"),
                         F.count(finite).alias("k")))
    j = per_trip_day.join(trips.select("trip_id", "route_id"), on="trip_id", how="inner")
    return (j.groupBy("route_id", "day")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("n").alias("n_points"),
                 (F.sum("s") / F.sum("k")).alias("mean_speed")))


def speed_grid(breadcrumb: DataFrame) -> DataFrame:
    """Points, trips and mean speed per cell of a thousandth of a degree, clock hour and kind of day.

    Coordinates become decimals before they are cut into cells, so a point on a cell's edge is never off by a binary
    rounding error.  Points are first combined per trip, then over trips, so a busy cell is summed in parts.
    """
    def cell(coordinate: str) -> Column:
        return F.floor(F.col(coordinate).cast("decimal(9,6)") * 1000).cast("bigint")

    counted = breadcrumb.where(is_finite(F.col("speed")) & _placed(F.col("latitude"), F.col("longitude"))
                               & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    group = ["day_kind", "hour", "cell_lat", "cell_lon"]
    per_trip = counted.groupBy(service_day(F.col("tstamp")).alias("day_kind"), F.hour("tstamp").alias("hour"),
                               cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"), "trip_id") \
        .agg(F.count("*").alias("n"), F.sum("speed").alias("speed"))
    return per_trip.groupBy(*group).agg(F.sum("n").alias("n_points"), F.count("trip_id").alias("n_trips"),
                                        (F.sum("speed") / F.sum("n")).alias("mean_speed"))


def route_headways(breadcrumb: DataFrame, trips: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """When each trip of a known route and direction first entered the box, and how long after the trip before it.

    Trips follow each other within a route, direction and calendar date.
    """
    entries = breadcrumb.where(in_box(box)).groupBy("trip_id").agg(F.min("tstamp").alias("entered_at"))
    known = trips.where("direction IS NOT NULL AND route_id <> -1").select("trip_id", "route_id", "direction")
    entered = entries.join(known, "trip_id")
    line = Window.partitionBy("route_id", "direction", F.to_date("entered_at")).orderBy("entered_at", "trip_id")
    at = F.unix_date(F.to_date("entered_at")).cast("bigint") * 86_400_000_000 + clock_micros(F.col("entered_at"))
    return entered.withColumn("at", at).select(
        "trip_id", "route_id", "direction", "entered_at", ((F.col("at") - F.lag("at").over(line)) / 1e6).alias("headway_s"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_STEP = ellipsoid_distance_sql("p_lat", "p_lon")
TRIP_SUMMARY_SQL = f"""
WITH o AS (
  SELECT *, lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon FROM breadcrumb
  WINDOW w AS (PARTITION BY trip_id ORDER BY tstamp, latitude, longitude, speed))
SELECT trip_id, min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp, count(*) AS n_points,
       coalesce(sum(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                          AND NOT (latitude = 0 AND longitude = 0)
                          AND p_lat IS NOT NULL AND p_lon IS NOT NULL AND NOT (p_lat = 0 AND p_lon = 0)
                         THEN {_STEP} END), 0.0) AS distance_m,
       avg(CASE WHEN isfinite(speed) THEN speed END) AS mean_speed,
       max(CASE WHEN isfinite(speed) THEN speed END) AS max_speed
FROM o GROUP BY trip_id
"""

def _route_day_sql() -> str:
    from fleetcrumbs.operators.model import ENRICHED_TRIPS_SQL
    return f"""
WITH e AS ({ENRICHED_TRIPS_SQL}),
d AS (SELECT trip_id, CAST(tstamp AS DATE) AS day, count(*) AS n,
             sum(CASE WHEN isfinite(speed) THEN speed END) AS s,
             count(CASE WHEN isfinite(speed) THEN speed END) AS k
      FROM breadcrumb GROUP BY 1, 2)
SELECT e.route_id, d.day, count(*) AS n_trips, sum(d.n) AS n_points, sum(d.s) / sum(d.k) AS mean_speed
FROM d JOIN e ON d.trip_id = e.trip_id GROUP BY e.route_id, d.day
"""


ROUTE_DAY_ACTIVITY_SQL = _route_day_sql()

SPEED_GRID_SQL = """
SELECT CASE dayofweek(tstamp) WHEN 6 THEN 'Saturday' WHEN 0 THEN 'Sunday' ELSE 'Weekday' END AS day_kind,
       CAST(hour(tstamp) AS INTEGER) AS hour,
       CAST(floor(CAST(latitude AS DECIMAL(9,6)) * 1000) AS BIGINT) AS cell_lat,
       CAST(floor(CAST(longitude AS DECIMAL(9,6)) * 1000) AS BIGINT) AS cell_lon,
       count(*) AS n_points, count(DISTINCT trip_id) AS n_trips, avg(speed) AS mean_speed
FROM breadcrumb
WHERE isfinite(speed) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
"""
ROUTE_HEADWAYS_SQL = f"""
SELECT trip_id, route_id, direction, entered_at,
       epoch_us(entered_at - lag(entered_at) OVER (PARTITION BY route_id, direction, CAST(entered_at AS DATE)
                                                   ORDER BY entered_at, trip_id)) / 1e6 AS headway_s
FROM (SELECT trip_id, min(tstamp) AS entered_at FROM breadcrumb
      WHERE latitude BETWEEN {DEFAULT_BOX[0]} AND {DEFAULT_BOX[1]} AND longitude BETWEEN {DEFAULT_BOX[2]} AND {DEFAULT_BOX[3]}
      GROUP BY trip_id) JOIN trip USING (trip_id)
WHERE direction IS NOT NULL AND route_id <> -1
"""
