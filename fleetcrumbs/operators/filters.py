"""Selections of stored points by clock time, calendar date, area and distance.

Every predicate is a built-in expression on the stored columns.  Date
selections are written as ranges on ``tstamp`` and areas as ranges on the
coordinates, so they reach the Parquet scan as pushed filters and row groups
outside them are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.functions.geo import within_radius
from fleetcrumbs.functions.timecols import (as_date, clock_between, date_in_list,
                                            date_in_range)
from fleetcrumbs.schemas import BREADCRUMB_COLUMNS

DEFAULT_BOX = (45.50, 45.52, -122.69, -122.67)  # lat_min, lat_max, lon_min, lon_max
DEFAULT_CENTRE = (45.508537, -122.649434)  # latitude, longitude
DEFAULT_RADIUS_M = 1000.0
DEFAULT_WEATHER = {"2023-01-12": "rainy", "2023-01-19": "non-rainy"}


def clock_window(start="16:00:00", end="18:00:00", end_inclusive: bool = True,
                 ts: str = "tstamp") -> Column:
    return clock_between(F.col(ts), start, end, end_inclusive)


def time_of_day_filter(points: DataFrame, start="16:00:00", end="18:00:00",
                       end_inclusive: bool = True) -> DataFrame:
    """Points whose clock time lies in ``[start, end]`` (or ``[start, end)``) on any date."""
    return points.where(clock_window(start, end, end_inclusive)).select(*BREADCRUMB_COLUMNS)


class DateCondition:
    """A condition on the calendar date of ``tstamp``: equal, in a list, between, or from."""

    def __init__(self, kind: str, *days):
        if kind not in ("eq", "in", "between", "from"):
            raise ValueError(f"unknown date condition {kind!r}")
        self.kind = kind
        self.days = [as_date(d) for d in days]

    @classmethod
    def equal(cls, day):
        return cls("eq", day)

    @classmethod
    def one_of(cls, days: Sequence):
        return cls("in", *days)

    @classmethod
    def between(cls, first, last):
        return cls("between", first, last)

    @classmethod
    def on_or_after(cls, first):
        return cls("from", first)

    def column(self, ts: str = "tstamp") -> Column:
        t = F.col(ts)
        if self.kind == "eq":
            return date_in_range(t, self.days[0], self.days[0])
        if self.kind == "in":
            return date_in_list(t, self.days)
        if self.kind == "between":
            return date_in_range(t, self.days[0], self.days[1])
        return date_in_range(t, self.days[0], None)

    def day_column(self, day: str = "day") -> Column:
        """The same condition on a stored calendar-day column (a partition column)."""
        d = F.col(day)
        if self.kind == "eq":
            return d == F.lit(self.days[0])
        if self.kind == "in":
            return d.isin(self.days)
        if self.kind == "between":
            return d.between(F.lit(self.days[0]), F.lit(self.days[1]))
        return d >= F.lit(self.days[0])

    def on(self, points: DataFrame, ts: str = "tstamp") -> DataFrame:
        """``points`` meeting the condition; a stored ``day`` column also prunes folders."""
        cond = self.column(ts)
        if "day" in points.columns:
            cond = cond & self.day_column()
        return points.where(cond)


def date_filter(points: DataFrame, condition: DateCondition | None = None) -> DataFrame:
    """Points whose calendar date meets ``condition`` (default: 2023-01-09)."""
    condition = condition or DateCondition.equal("2023-01-09")
    return condition.on(points).select(*BREADCRUMB_COLUMNS)


def in_box(box=DEFAULT_BOX) -> Column:
    lat_min, lat_max, lon_min, lon_max = box
    return (F.col("latitude").between(float(lat_min), float(lat_max))
            & F.col("longitude").between(float(lon_min), float(lon_max)))


def bbox_filter(points: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Points inside the box, edges included; null coordinates fail."""
    return points.where(in_box(box)).select(*BREADCRUMB_COLUMNS)


def near(centre=DEFAULT_CENTRE, radius_m: float = DEFAULT_RADIUS_M) -> Column:
    lat0, lon0 = centre
    return within_radius(F.col("latitude"), F.col("longitude"), lat0, lon0, radius_m)


def radius_filter(points: DataFrame, centre=DEFAULT_CENTRE,
                  radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Points within ``radius_m`` metres of ``centre`` on the WGS84 ellipsoid."""
    return points.where(near(centre, radius_m)).select(*BREADCRUMB_COLUMNS)


def date_label(labels: Mapping, ts: str = "tstamp") -> Column:
    """The label of the calendar date of ``ts``; null for dates not in ``labels``."""
    expr = None
    for day, label in labels.items():
        cond = date_in_range(F.col(ts), day, day)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def label_dates(points: DataFrame, labels: Mapping | None = None) -> DataFrame:
    """Every point with the label of its calendar date (default: weather by day)."""
    labels = DEFAULT_WEATHER if labels is None else labels
    return points.select("tstamp", "trip_id", date_label(labels).alias("label"))


def trips_through_area(points: DataFrame, area: Column | None = None,
                       when: Column | None = None) -> DataFrame:
    """All points meeting ``when`` of the trips with a point meeting ``area`` and ``when``.

    The qualifying trip ids come from a self semi join: the selected points
    are aggregated to distinct trip ids first, so only those ids shuffle.
    """
    area = in_box() if area is None else area
    when = clock_window() if when is None else when
    in_time = points.where(when).select(*BREADCRUMB_COLUMNS)
    seen = in_time.where(area).select("trip_id").distinct()
    return in_time.join(seen, on="trip_id", how="left_semi").select(*BREADCRUMB_COLUMNS)


def points_with_trip(points: DataFrame, trips: DataFrame) -> DataFrame:
    """Every point with its trip's route, vehicle, service key and direction (inner join)."""
    return points.join(trips.select("trip_id", "route_id", "vehicle_id", "service_key", "direction"),
                       on="trip_id", how="inner").select(
        *BREADCRUMB_COLUMNS, "route_id", "vehicle_id", "service_key", "direction")


# --- reference SQL (DuckDB) ---------------------------------------------------

def ellipsoid_distance_sql(lat0, lon0, lat: str = "latitude", lon: str = "longitude") -> str:
    """The distance of ``functions.geo`` in SQL, from (lat0, lon0) to (lat, lon)."""
    from fleetcrumbs.functions.geo import WGS84_A, WGS84_E2
    phi = f"radians(({lat} + ({lat0})) / 2.0)"
    w = f"(1.0 - {WGS84_E2} * pow(sin({phi}), 2))"
    dy = f"({WGS84_A * (1.0 - WGS84_E2)} / pow({w}, 1.5) * radians({lat} - ({lat0})))"
    dx = f"({WGS84_A} / sqrt({w}) * cos({phi}) * radians({lon} - ({lon0})))"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


_P = "tstamp, latitude, longitude, speed, trip_id"
TIME_OF_DAY_SQL = f"SELECT {_P} FROM breadcrumb WHERE CAST(tstamp AS TIME) BETWEEN '16:00:00' AND '18:00:00'"
DATE_SQL = f"SELECT {_P} FROM breadcrumb WHERE CAST(tstamp AS DATE) = DATE '2023-01-09'"
BOX_SQL = (f"SELECT {_P} FROM breadcrumb WHERE latitude BETWEEN 45.50 AND 45.52 "
           f"AND longitude BETWEEN -122.69 AND -122.67")
RADIUS_SQL = (f"SELECT {_P} FROM breadcrumb WHERE "
              f"{ellipsoid_distance_sql(DEFAULT_CENTRE[0], DEFAULT_CENTRE[1])} <= {DEFAULT_RADIUS_M}")
DATE_LABELS_SQL = ("SELECT tstamp, trip_id, CASE CAST(tstamp AS DATE) WHEN DATE '2023-01-12' THEN 'rainy' "
                   "WHEN DATE '2023-01-19' THEN 'non-rainy' END AS label FROM breadcrumb")
TRIPS_THROUGH_AREA_SQL = (f"SELECT {_P} FROM ({TIME_OF_DAY_SQL}) WHERE trip_id IN "
                          f"(SELECT trip_id FROM ({TIME_OF_DAY_SQL}) WHERE latitude BETWEEN 45.50 AND 45.52 "
                          f"AND longitude BETWEEN -122.69 AND -122.67)")
POINTS_WITH_TRIP_SQL = (f"SELECT b.tstamp, b.latitude, b.longitude, b.speed, b.trip_id, t.route_id, t.vehicle_id, "
                        f"t.service_key, t.direction FROM breadcrumb b JOIN trip t ON b.trip_id = t.trip_id")
