"""Worked cases of the summaries over stored tables and of the smaller readers.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from fleetcrumbs.operators import derive, model
from fleetcrumbs.plans import summaries
from fleetcrumbs.schemas import BREADCRUMB_SCHEMA, STOP_EVENT_SCHEMA, TRIP_SCHEMA

NOON = dt.datetime(2023, 1, 14, 12, 0, 0)  # a Saturday


def points(spark, rows):
    return spark.createDataFrame(rows, BREADCRUMB_SCHEMA)


def test_cells_have_exact_edges(spark):
    places = [(45.512, -122.676), (45.512999, -122.676001), (45.5119999, -122.6759996), (0.0, 0.0), (91.0, 5.0), (None, 5.0)]
    rows = [(NOON, lat, lon, speed, trip) for trip, (lat, lon) in enumerate(places) for speed in (4.0, -2.0, float("nan"), None)]
    grid = summaries.speed_grid(points(spark, rows)).collect()
    assert {(r.cell_lat, r.cell_lon): (r.n_points, r.n_trips, r.mean_speed) for r in grid} == {
        (45512, -122676): (4, 2, 1.0), (45512, -122677): (2, 1, 1.0)}
    assert {(r.day_kind, r.hour) for r in grid} == {("Saturday", 12)}


def test_headways_follow_the_first_entry(spark):
    box = (45.0, 46.0, -123.0, -122.0)
    at = [(1, 0), (1, 500), (2, 90.5), (3, 90.5), (4, 7), (5, 8), (6, 43_200)]
    rows = [(NOON + dt.timedelta(seconds=s), 45.5, -122.5, 1.0, trip) for trip, s in at] + [(NOON, 40.0, -122.5, 1.0, 2)]
    trips = [(t, 20, 1, "W", "0") for t in (1, 2, 3, 6, 9)] + [(4, -1, 1, "W", "0"), (5, 20, 1, "W", None)]
    found = summaries.route_headways(points(spark, rows), spark.createDataFrame(trips, TRIP_SCHEMA), box).collect()
    assert {r.trip_id: r.headway_s for r in found} == {1: None, 2: 90.5, 3: 0.0, 6: None}  # trip 6 enters at midnight


def test_coverage_accounts_for_every_point(spark):
    trips = spark.createDataFrame([(1, 20, 5, "W", "0"), (2, 20, 5, "W", "0"), (3, 20, None, "W", "0")], TRIP_SCHEMA)
    events = spark.createDataFrame([(1, 5, 20, "W", 0), (2, 6, 20, "W", 0), (3, 5, 20, "W", 0), (4, 5, 20, "W", 0)], STOP_EVENT_SCHEMA)
    stored = points(spark, [(NOON, 45.5, -122.5, 1.0, trip) for trip in (1, 1, 5)])
    found = {r.trip_id: tuple(r)[1:] for r in model.trip_coverage(trips, stored, events).collect()}
    assert found == {1: (True, True, 2, True), 2: (True, True, 0, False), 3: (True, True, 0, None),
                     4: (False, True, 0, None), 5: (False, False, 1, None)}


def test_dates_are_filled_within_a_vehicle(spark):
    a, b = dt.date(2023, 1, 9), dt.date(2023, 1, 10)
    rows = [(0, 2, b), (1, 1, None), (2, 1, a), (3, 2, None), (4, None, None), (5, None, a), (6, 3, None)]
    parsed = spark.createDataFrame(rows, "ingest_seq long, VEHICLE_ID long, op_date date")
    found = derive.fill_date_within(parsed, piece_rows=2).orderBy("ingest_seq").collect()
    assert [r.op_date for r in found] == [b, a, a, b, a, a, None]
    assert [r.filled for r in found] == [False, True, False, True, True, False, False]
    whole = derive.fill_date_within(parsed, share=[]).orderBy("ingest_seq").select("op_date").collect()
    assert whole == derive.fill_operating_date(parsed).orderBy("ingest_seq").select("op_date").collect()
