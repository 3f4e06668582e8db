"""The seven map analyses over the stored ``breadcrumb`` and ``trip`` tables.

Each is a function of the two DataFrames with its selection as parameters and
the defaults of the published maps.  Filters are applied to both sides before
the join on ``trip_id``; the trip side is reduced to the matching trip ids and
the columns needed, and adaptive execution turns the join into a broadcast
when that reduced side turns out small at run time (the trip table grows
every day, so no broadcast is forced).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.operators.filters import (DEFAULT_BOX, DEFAULT_CENTRE,
                                           DEFAULT_RADIUS_M, DEFAULT_WEATHER,
                                           DateCondition, clock_window, date_label,
                                           in_box, near)
from fleetcrumbs.schemas import BREADCRUMB_COLUMNS

POINT = BREADCRUMB_COLUMNS


def trip_trace_rows(breadcrumb: DataFrame, trip: DataFrame | None = None,
                    trip_id: int = 234279603) -> DataFrame:
    return breadcrumb.where(F.col("trip_id") == F.lit(trip_id)).select(*POINT)


def route_trip_window_rows(breadcrumb: DataFrame, trip: DataFrame, route_id: int = 20,
                           trip_id: int = 235074028, start="16:00:00", end="18:00:00") -> DataFrame:
    pts = breadcrumb.where((F.col("trip_id") == F.lit(trip_id)) & clock_window(start, end)).select(*POINT)
    trips = trip.where((F.col("trip_id") == F.lit(trip_id)) & (F.col("route_id") == F.lit(route_id)))
    return pts.join(trips.select("trip_id"), on="trip_id", how="left_semi")


def area_visitors_rows(breadcrumb: DataFrame, trip: DataFrame, service_key: str = "W",
                       day="2023-01-09", start="09:00:00", end="11:00:00",
                       box=(45.5095, 45.5115, -122.6850, -122.6820)) -> DataFrame:
    in_time = DateCondition.equal(day).on(breadcrumb).where(clock_window(start, end)).select(*POINT)
    keyed = trip.where(F.col("service_key") == F.lit(service_key)).select("trip_id")
    seen = in_time.where(in_box(box)).select("trip_id").distinct()
    qualifying = seen.join(keyed, on="trip_id", how="left_semi")
    return in_time.join(qualifying, on="trip_id", how="left_semi")


def near_landmark_rows(breadcrumb: DataFrame, trip: DataFrame | None = None, day="2023-01-10",
                       before="11:00:00", centre=DEFAULT_CENTRE,
                       radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    return (DateCondition.equal(day).on(breadcrumb)
            .where(clock_window("00:00:00", before, end_inclusive=False) & near(centre, radius_m))
            .select(*POINT))


def weather_comparison_rows(breadcrumb: DataFrame, trip: DataFrame | None = None,
                            labels: Mapping | None = None, start="10:00:00",
                            end="13:00:00") -> DataFrame:
    labels = DEFAULT_WEATHER if labels is None else labels
    days = DateCondition.one_of(list(labels))
    return (days.on(breadcrumb).where(clock_window(start, end))
            .select(*POINT, date_label(labels).alias("weather")))


def service_day_area_rows(breadcrumb: DataFrame, trip: DataFrame, first="2023-01-15",
                          last="2023-01-21", start="07:00:00", end="09:00:00", box=DEFAULT_BOX,
                          service_keys: Sequence[str] = ("W", "S", "U")) -> DataFrame:
    pts = (DateCondition.between(first, last).on(breadcrumb)
           .where(clock_window(start, end) & in_box(box)).select(*POINT))
    trips = trip.where(F.col("service_key").isin(list(service_keys))).select("trip_id", "service_key")
    return pts.join(trips, on="trip_id", how="inner").select(*POINT, "service_key")


def weekday_rush_hour_rows(breadcrumb: DataFrame, trip: DataFrame, service_key: str = "W",
                           first="2023-01-09", start="16:00:00", end="18:00:00") -> DataFrame:
    pts = DateCondition.on_or_after(first).on(breadcrumb).where(clock_window(start, end)).select(*POINT)
    trips = trip.where(F.col("service_key") == F.lit(service_key)).select("trip_id")
    return pts.join(trips, on="trip_id", how="left_semi")


@dataclass(frozen=True)
class Layer:
    """An analysis as a map layer: its rows, output columns and row order.

    ``order`` is empty for unordered analyses; ``export_order`` is the order
    used to number their lines when written.
    """
    name: str
    rows: Callable[..., DataFrame]
    columns: tuple[str, ...]
    order: tuple[str, ...]
    export_order: tuple[str, ...]

    def result(self, breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
        rows = self.rows(breadcrumb, trip, **params)
        if self.order:
            rows = rows.orderBy(*self.order)
        return rows.select(*self.columns)


_PT = tuple(POINT)
LAYERS = {layer.name: layer for layer in [
    Layer("trip_trace", trip_trace_rows, ("longitude", "latitude", "speed"), ("tstamp",), ("tstamp",)),
    Layer("route_trip_window", route_trip_window_rows, ("longitude", "latitude", "speed"),
          ("tstamp",), ("tstamp",)),
    Layer("area_visitors", area_visitors_rows, _PT, ("trip_id", "tstamp"), ("trip_id", "tstamp")),
    Layer("near_landmark", near_landmark_rows, _PT, (), ("tstamp", "trip_id")),
    Layer("weather_comparison", weather_comparison_rows, ("latitude", "longitude", "speed", "weather"),
          (), ("tstamp", "trip_id")),
    Layer("service_day_area", service_day_area_rows, _PT + ("service_key",), ("tstamp",), ("tstamp",)),
    Layer("weekday_rush_hour", weekday_rush_hour_rows, _PT, ("tstamp",), ("tstamp",)),
]}


def trip_trace(breadcrumb: DataFrame, trip_id: int = 234279603) -> DataFrame:
    """One trip's points in time order: ``longitude, latitude, speed``."""
    return LAYERS["trip_trace"].result(breadcrumb, None, trip_id=trip_id)


def route_trip_window(breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
    """Points of one trip on one route within a clock window, in time order."""
    return LAYERS["route_trip_window"].result(breadcrumb, trip, **params)


def area_visitors(breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
    """All points on a day in a window of the trips of a service key seen in a box then.

    Ordered by ``(trip_id, tstamp)``; points outside the box are included.
    """
    return LAYERS["area_visitors"].result(breadcrumb, trip, **params)


def near_landmark(breadcrumb: DataFrame, **params) -> DataFrame:
    """Points on a day before a clock time within a radius of a centre; unordered."""
    return LAYERS["near_landmark"].result(breadcrumb, None, **params)


def weather_comparison(breadcrumb: DataFrame, **params) -> DataFrame:
    """Points of the labelled days within the window, with the day's label as ``weather``."""
    return LAYERS["weather_comparison"].result(breadcrumb, None, **params)


def service_day_area(breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
    """Points in a box over a date range and window, with their trip's service key."""
    return LAYERS["service_day_area"].result(breadcrumb, trip, **params)


def weekday_rush_hour(breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
    """Points of one service key's trips from a start date on, within the window."""
    return LAYERS["weekday_rush_hour"].result(breadcrumb, trip, **params)


# The seven analyses with their defaults, in the order the maps are built.
ANALYSES = {name: (lambda layer: (lambda bc, tr: layer.result(bc, tr)))(layer)
            for name, layer in LAYERS.items()}


# --- reference SQL (DuckDB) ---------------------------------------------------
# Some analyses as plain SQL over the stored tables, with their default parameters.

def _sql():
    from fleetcrumbs.operators.filters import ellipsoid_distance_sql
    p = "b.tstamp, b.latitude, b.longitude, b.speed, b.trip_id"
    t = "CAST(b.tstamp AS TIME)"
    day = "CAST(b.tstamp AS DATE)"
    trace = "SELECT longitude, latitude, speed FROM breadcrumb b WHERE trip_id = 234279603 ORDER BY tstamp"
    near_ = (f"SELECT {p} FROM breadcrumb b WHERE {day} = DATE '2023-01-10' AND {t} < '11:00:00' "
             f"AND {ellipsoid_distance_sql(45.508537, -122.649434)} <= 1000.0")
    weather = (f"SELECT b.latitude, b.longitude, b.speed, CASE {day} WHEN DATE '2023-01-12' THEN 'rainy' "
               f"ELSE 'non-rainy' END AS weather FROM breadcrumb b "
               f"WHERE {day} IN (DATE '2023-01-12', DATE '2023-01-19') AND {t} BETWEEN '10:00:00' AND '13:00:00'")
    return trace, near_, weather


TRIP_TRACE_SQL, NEAR_LANDMARK_SQL, WEATHER_COMPARISON_SQL = _sql()

_FINITE = "isfinite(latitude) AND isfinite(longitude) AND isfinite(speed)"
WEATHER_LAYER_COUNTS_SQL = (f"SELECT weather, count(*) FILTER (WHERE {_FINITE}) AS n_features "
                            f"FROM ({WEATHER_COMPARISON_SQL}) GROUP BY weather")
