"""Inputs are read exactly: JSON texts, page markup and numbers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetcrumbs.plans import analyses, jobs
from fleetcrumbs.schemas import BREADCRUMB_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from fleetcrumbs.sources import landed, messages

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)
READING = {"EVENT_NO_TRIP": 7, "VEHICLE_ID": 3, "OPD_DATE": "09JAN2023:00:00:00", "ACT_TIME": 40000, "METERS": 5,
           "GPS_LATITUDE": 45.5, "GPS_LONGITUDE": -122.6, "GPS_HDOP": 0.9}


@pytest.mark.parametrize("text, decodes", [
    ('{"ACT_TIME":5}', True), ('{"ACT_TIME":5}\n', True), ('\t{"ACT_TIME":5} ', True), ('{"ACT_TIME":null}', True),
    ('{"OTHER":{"OPD_DATE":5}}', True), ('{"act_time":"x"}', True), ('{}', True),
    ('{"ACT_TIME":5} {"ACT_TIME":6}', False), ('{"ACT_TIME":5} junk}', False), ("{'ACT_TIME':5}", False),
    ('{"ACT_TIME":5.0}', False), ('{"ACT_TIME":"5"}', False), ('{"OPD_DATE":5}', False), ('{"METERS":NaN}', False),
    ('[{"ACT_TIME":5}]', False), ('{"ACT_TIME":5', False), ('{"ACT_TIME":5},{}', False), ("", False), (None, False)])
def test_a_message_is_one_object(spark, text, decodes):
    df = spark.createDataFrame([(1, T0, text)], MESSAGE_SCHEMA)
    assert messages.breadcrumb_decode(df).count() == decodes
    assert messages.breadcrumb_undecodable(df).count() == (not decodes)


def test_payload_elements_and_status(spark):
    bodies = {1: '[{"a":1.0}]\n', 2: '["x", null, 3]', 3: '[1] junk]', 4: '[1] [2]', 5: '[NaN]', 6: "[]\n", 7: '{"a":[1]}'}
    payloads = spark.createDataFrame([(i, str(i), T0, 200, b) for i, b in bodies.items()],
                                     "fetch_id long, vehicle_id string, fetched_at timestamp, status int, body string")
    got = {}
    for r in landed.payload_explode(payloads).orderBy("fetch_id", "element_no").collect():
        got.setdefault(r.fetch_id, []).append(r.value)
    assert got == {1: ['{"a":1.0}'], 2: ['"x"', "null", "3"]}
    roster = spark.createDataFrame([(i, str(i)) for i in bodies], "line_no long, line string")
    failed = {r.vehicle_id: r.status for r in landed.failed_vehicles(roster, payloads).collect()}
    assert failed == {"3": "unparseable", "4": "unparseable", "5": "unparseable", "6": "empty", "7": "unparseable"}


def test_clean_feed_has_nothing_to_report(spark, tmp_path):
    rows = [(i, T0 + dt.timedelta(seconds=i), json.dumps(READING | {"ACT_TIME": 40000 + 5 * i, "METERS": 10 * i}))
            for i in range(4)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/crumb_messages.parquet")
    rejects, findings = jobs.crumb_rejects(spark, str(tmp_path)), jobs.validation_report(spark, str(tmp_path))
    assert rejects.count() == 0 and "ingest_seq" in rejects.columns
    assert findings.columns


def _points(spark, rows):
    return spark.createDataFrame([(t, lat, lon, float(i), trip) for i, (t, lat, lon, trip) in enumerate(rows)],
                                 BREADCRUMB_SCHEMA)


def test_trip_trace_and_route_window(spark):
    at = lambda h, m=0, s=0: dt.datetime(2023, 1, 9, h, m, s)
    points = _points(spark, [(at(18), 1.0, 2.0, 5), (at(16), 1.0, 2.0, 5), (at(15, 59, 59), 1.0, 2.0, 5),
                             (at(18, 0, 1), 1.0, 2.0, 5), (at(17), 1.0, 2.0, 6)])
    trips = spark.createDataFrame([(5, 20, 1, "W", "0"), (6, 20, 1, "W", "0"), (7, 21, 1, "W", "0")], TRIP_SCHEMA)
    assert [r.speed for r in analyses.trip_trace(points, trip_id=5).collect()] == [2.0, 1.0, 0.0, 3.0]
    assert [r.speed for r in analyses.route_trip_window(points, trips, trip_id=5).collect()] == [1.0, 0.0]
    assert analyses.route_trip_window(points, trips, trip_id=5, route_id=21).count() == 0


def test_near_landmark_bounds(spark):
    lat, lon = 45.508537, -122.649434
    day = dt.datetime(2023, 1, 10)
    hours = [(0, lon), (10.999, lon), (11, lon), (24, lon), (9, lon + 0.0127), (9, lon + 0.0129)]
    points = _points(spark, [(day + dt.timedelta(hours=h), lat, x, 1) for h, x in hours])
    assert sorted(r.speed for r in analyses.near_landmark(points).collect()) == [0.0, 1.0, 4.0]


def test_service_day_area_bounds(spark):
    at = lambda day, h=8, s=0: dt.datetime(2023, 1, day, h, 0, s)
    rows = [(at(15, 7), 45.50, -122.69, 1), (at(21, 9), 45.52, -122.67, 1), (at(14), 45.51, -122.68, 1),
            (at(22), 45.51, -122.68, 1), (at(16, 9, 1), 45.51, -122.68, 1), (at(16), 45.521, -122.68, 1),
            (at(16), 45.51, -122.68, 2)]
    trips = spark.createDataFrame([(1, 20, 1, "S", "0"), (2, 20, 1, "Sunday", "0")], TRIP_SCHEMA)
    got = analyses.service_day_area(_points(spark, rows), trips).collect()
    assert [(r.speed, r.service_key) for r in got] == [(0.0, "S"), (1.0, "S")]
