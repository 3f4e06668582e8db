"""Hand-worked cases for the boundaries of each step, on small made-up readings."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from fleetcrumbs.functions import styles
from fleetcrumbs.functions.geo import ellipsoid_distance_m
from fleetcrumbs.operators import clean, derive, filters, model, quality
from fleetcrumbs.plans import analyses
from fleetcrumbs.schemas import BREADCRUMB_SCHEMA, TRIP_SCHEMA
from fleetcrumbs.sources import messages

READING = ("ingest_seq long, arrival_ts timestamp, EVENT_NO_TRIP long, VEHICLE_ID long, OPD_DATE string, "
           "ACT_TIME long, METERS double, GPS_LATITUDE double, GPS_LONGITUDE double, GPS_HDOP double")
T0 = dt.datetime(2023, 1, 10, 9, 0, 0)


def readings(spark, rows):
    """Made-up decoded readings: (trip, vehicle, opd, act_time, meters[, lat, lon, hdop])."""
    full = []
    for i, r in enumerate(rows):
        r = tuple(r) + (45.5, -122.6, 1.0)[len(r) - 5:] if len(r) < 8 else tuple(r)
        full.append((i, T0 + dt.timedelta(seconds=i), *r))
    return spark.createDataFrame(full, READING)


def col_values(df, name, order="ingest_seq"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def test_operating_date_parsing(spark):
    df = readings(spark, [(1, 1, t, 0, 0.0) for t in
                          ["09JAN2023:00:00:00", "9jan2023:x", "09JAN2023", "31FEB2023:00", None, "009JAN2023:0"]])
    got = col_values(derive.parse_operating_date(df), "op_date")
    d = dt.date(2023, 1, 9)
    assert got == [d, d, None, None, None, None]


@pytest.mark.parametrize("piece_rows", [1, 2, 1 << 16])
def test_fill_dates_forward_then_first(spark, piece_rows):
    a, b = "10JAN2023:00:00:00", "12JAN2023:00:00:00"
    df = derive.parse_operating_date(readings(spark, [(1, 1, t, 0, 0.0) for t in [None, a, None, b, None]]))
    out = derive.fill_operating_date(df, piece_rows)
    da, db = dt.date(2023, 1, 10), dt.date(2023, 1, 12)
    assert col_values(out, "op_date") == [da, da, da, db, db]
    assert col_values(out, "filled") == [True, False, True, False, True]


def test_fill_dates_without_any_date(spark):
    df = derive.parse_operating_date(readings(spark, [(1, 1, None, 0, 0.0)] * 3))
    assert col_values(derive.fill_operating_date(df), "op_date") == [None] * 3


def test_timestamp_rolls_past_midnight_and_service_day(spark):
    df = readings(spark, [(1, 1, "13JAN2023:00:00:00", 90000, 0.0), (1, 1, "13JAN2023:00:00:00", -3600, 0.0),
                          (1, 1, "13JAN2023:00:00:00", None, 0.0)])
    out = derive.derive_all(df)
    assert col_values(out, "tstamp") == [dt.datetime(2023, 1, 14, 1, 0), dt.datetime(2023, 1, 12, 23, 0), None]
    assert col_values(out, "service_key") == ["Saturday", "Weekday", None]


@pytest.mark.parametrize("ranges", [None, 2, 9])
def test_speed_from_consecutive_readings(spark, ranges):
    times = [100, 105, 110, 110, 115, 120]
    metres = [0, 50, 150, 160, 660, 650]
    df = readings(spark, [(7, 1, "09JAN2023:00", t, float(m)) for t, m in zip(times, metres)])
    out = derive.derive_speed(derive.derive_timestamp(derive.fill_operating_date(
        derive.parse_operating_date(df))), ranges)
    assert col_values(out, "speed") == [10.0, 10.0, 20.0, 0.0, 100.0, -2.0]
    capped = clean.clean_points(derive.derive_service_key(out))
    kept = model.dedupe_breadcrumbs(capped)
    assert col_values(kept, "speed", order="tstamp") == [10.0, 10.0, 20.0, -2.0]


def test_speed_of_lone_point_and_null_meters(spark):
    df = readings(spark, [(1, 1, "09JAN2023:00", 50, 5.0),
                          (2, 1, "09JAN2023:00", 0, 0.0), (2, 1, "09JAN2023:00", 5, 50.0),
                          (2, 1, "09JAN2023:00", 10, None), (2, 1, "09JAN2023:00", 15, 150.0)])
    out = derive.derive_all(df)
    assert col_values(out, "speed") == [0.0, 10.0, 10.0, None, None]
    assert clean.clean_points(out).count() == 3  # the lone point and the first two of trip 2


def test_duplicate_survives_when_its_twin_is_capped(spark):
    df = readings(spark, [(3, 1, "09JAN2023:00", 0, 0.0), (3, 1, "09JAN2023:00", 5, 500.0),
                          (3, 1, "09JAN2023:00", 5, 500.0)])
    out = derive.derive_all(df)
    assert col_values(out, "speed") == [100.0, 100.0, 0.0]
    points = model.dedupe_breadcrumbs(clean.clean_points(out))
    assert [r.ingest_seq for r in points.collect()] == [2]


def test_speed_cap_boundary(spark):
    df = readings(spark, [(4, 1, "09JAN2023:00", 0, 0.0), (4, 1, "09JAN2023:00", 1, 80.0),
                          (5, 1, "09JAN2023:00", 0, 0.0), (5, 1, "09JAN2023:00", 1, 80.01)])
    out = clean.speed_cap(derive.derive_all(df))
    assert sorted(r.EVENT_NO_TRIP for r in out.collect()) == [4, 4]


def test_message_checks(spark):
    df = readings(spark, [(1, 1, "x", -1, 5.0, 0.0, 0.0, 0.0), (1, 1, "x", 0, -1.0, 0.0, 1.0, 1.0),
                          (1, 1, "x", 97200, 0.0, None, 1.0, -1.0), (1, 1, "x", 97201, 0.0, 1.0, 1.0, None),
                          (1, 1, "x", None, 0.0, 1.0, 1.0, 1.0)])
    assert sorted(r.act_time for r in quality.check_act_time(df).collect()) == [-1, 97201]
    assert [r.meters for r in quality.check_meters(df).collect()] == [-1.0]
    assert sorted(r.hdop for r in quality.check_hdop(df).collect()) == [-1.0, 0.0]
    assert [r.ingest_seq for r in quality.check_zero_gps(df).collect()] == [0]
    assert clean.drop_null_gps(df).count() == 4



def test_row_rules_in_one_pass_equal_each_check(spark):
    """A reading failing several rules gives one finding per rule; an extra rule joins the pass."""
    df = readings(spark, [(1, 1, "x", -1, -5.0, 0.0, 0.0, 0.0), (1, 1, "x", 0, -1.0, 0.0, 1.0, 1.0),
                          (1, 1, "x", 97200, None, None, 1.0, -1.0), (1, 1, "x", 97201, 0.0, 1.0, 1.0, None),
                          (1, 1, "x", None, 0.0, 1.0, 1.0, 1.0), (1, 1, "x", 99999, -2.0, 0.0, 0.0, -3.0)])
    def text(v):
        return None if v is None else str(v)

    want = sorted([("check_act_time", "message", str(r.ingest_seq), str(r.act_time))
                   for r in quality.check_act_time(df).collect()]
                  + [("check_meters", "message", str(r.ingest_seq), text(r.meters))
                     for r in quality.check_meters(df).collect()]
                  + [("check_hdop", "message", str(r.ingest_seq), text(r.hdop))
                     for r in quality.check_hdop(df).collect()]
                  + [("check_zero_gps", "message", str(r.ingest_seq), None)
                     for r in quality.check_zero_gps(df).collect()], key=str)
    got = sorted([tuple(r) for r in quality.row_findings(df).collect()], key=str)
    assert got == want
    assert len([g for g in got if g[2] == "5"]) == 4
    extra = [("late_reading", F.col("ACT_TIME") > 90000, F.col("ACT_TIME"))]
    report = quality.validation_report(df, extra_rules=extra)
    assert sorted(r.item for r in report.where("rule = 'late_reading'").collect()) == ["2", "3", "5"]

def test_required_fields(spark):
    df = readings(spark, [(None, 1, "x", 0, 0.0), (1, None, None, 0, 0.0), (1, 1, "x", None, 0.0)])
    got = {r.field: r.n_null for r in quality.check_required(df).collect()}
    assert got == {"EVENT_NO_TRIP": 1, "VEHICLE_ID": 1, "OPD_DATE": 1, "ACT_TIME": 1}


@pytest.mark.parametrize("piece", [1, 900])
def test_monotonic_meters(spark, piece):
    df = readings(spark, [(1, 1, "x", 0, 5.0), (1, 1, "x", 1, 5.0), (1, 1, "x", 2, 6.0),
                          (2, 1, "x", 0, 5.0), (2, 1, "x", 1, 4.0),
                          (3, 1, "x", 0, 5.0), (3, 1, "x", 1, None), (4, 1, "x", 0, None)])
    got = sorted(r.trip_id for r in quality.check_monotonic_meters(df, piece).collect())
    assert got == [2, 3, 4]


def test_one_vehicle(spark):
    df = readings(spark, [(1, 1, "x", 0, 0.0), (1, 1, "x", 0, 0.0), (1, None, "x", 0, 0.0),
                          (2, 1, "x", 0, 0.0), (2, 2, "x", 0, 0.0)])
    assert [(r.trip_id, r.n_vehicles) for r in quality.check_one_vehicle(df).collect()] == [(2, 2)]


def _cleaned(spark, rows):
    schema = "ingest_seq long, trip_id long, tstamp timestamp_ntz, ACT_TIME long"
    return spark.createDataFrame(rows, schema)


def test_time_uniformity(spark):
    even = _cleaned(spark, [(i, 1, dt.datetime(2023, 1, 9), h * 3600) for i, h in enumerate(range(24))])
    r = quality.check_time_uniformity(spark, even).first()
    assert (r.mean_count, r.std_count, r.skewed) == (1.0, 0.0, False)
    lumpy = _cleaned(spark, [(i, 1, dt.datetime(2023, 1, 9), 86400) for i in range(24)]
                     + [(99, 1, dt.datetime(2023, 1, 9), 90000)])
    r = quality.check_time_uniformity(spark, lumpy).first()
    assert r.mean_count == 1.0 and math.isclose(r.std_count, math.sqrt(23)) and r.skewed
    empty = _cleaned(spark, [])
    r = quality.check_time_uniformity(spark, empty).first()
    assert (r.mean_count, r.std_count, r.skewed) == (0.0, 0.0, False)


@pytest.mark.parametrize("piece", [1, 60])
def test_trip_runs(spark, piece):
    t = [dt.datetime(2023, 1, 9, 10, 0, s) for s in range(3)]
    one = _cleaned(spark, [(0, 1, t[0], 0), (1, 1, t[1], 0), (2, 2, t[2], 0)])
    r = quality.check_trip_runs(one, piece).first()
    assert (r.n_runs, r.n_trips, r.interleaved) == (2, 2, False)
    mixed = _cleaned(spark, [(0, 1, t[0], 0), (1, 2, t[1], 0), (2, 1, t[2], 0)])
    r = quality.check_trip_runs(mixed, piece).first()
    assert (r.n_runs, r.n_trips, r.interleaved) == (3, 2, True)
    r = quality.check_trip_runs(_cleaned(spark, []), piece).first()
    assert (r.n_runs, r.n_trips, r.interleaved) == (0, 0, False)


def test_decoding_refuses_wrong_types(spark):
    # Made-up message texts covering each kind of refusal.
    texts = ['{"EVENT_NO_TRIP": 1, "ACT_TIME": 5, "OPD_DATE": "09JAN2023:00"}',
             '{"EVENT_NO_TRIP": 1, "ACT_TIME": 5.0}', '{"EVENT_NO_TRIP": "1"}', '{"METERS": "2.5"}',
             '[{"EVENT_NO_TRIP": 1}]', "", "not json", '{"EVENT_NO_TRIP": 1, "ACT', '{"OPD_DATE": 5}',
             '{"event_no_trip": 7}', '{"GPS_HDOP": NaN}', '{"EVENT_NO_TRIP": 2} trailing', '{"OPD_DATE": null}']
    msgs = spark.createDataFrame([(i, T0, v) for i, v in enumerate(texts)],
                                 "ingest_seq long, arrival_ts timestamp, value string")
    ok = {r.ingest_seq: r for r in messages.breadcrumb_decode(msgs).collect()}
    assert sorted(ok) == [0, 9, 12]
    assert ok[9].EVENT_NO_TRIP is None  # keys are case-sensitive
    assert messages.breadcrumb_undecodable(msgs).count() == len(texts) - 3


def test_stop_decode(spark):
    tab = "\t"
    texts = [tab.join(["2913", "a", "b", "15", "0", "W", "234000013"]),
             tab.join(["2913", "a", "b", "15", "0", "234000013"]),
             tab.join(["2913", "a", "b", "x", "0", "W", "7"]),
             tab.join(["", "a", "b", "15", "0", "W", "7"]),
             tab.join(["2913", "a", "b", "-15", "1", "S", "8"]) + "\r\n",
             tab.join(["2913", "a", "b", "15", "1", "S", "9", ""])]
    msgs = spark.createDataFrame([(i, T0, v) for i, v in enumerate(texts)],
                                 "ingest_seq long, arrival_ts timestamp, value string")
    got = {r.ingest_seq: r for r in messages.stop_decode(msgs).collect()}
    assert sorted(got) == [0, 4]
    assert (got[0].trip_id, got[0].vehicle_number, got[0].route_number, got[0].direction,
            got[0].service_key) == (234000013, 2913, 15, 0, "W")
    assert got[4].route_number == -15 and got[4].trip_id == 8
    assert messages.stop_refused(msgs).count() == 4


def test_enrich_overwrites_with_nulls_and_keeps_unmatched(spark):
    trips = spark.createDataFrame([(1, -1, 10, "Weekday", "0"), (2, -1, 11, "Sunday", "0")], TRIP_SCHEMA)
    events = spark.createDataFrame([(1, 10, None, "W", 1), (3, 12, 5, "S", 0)],
                                   "trip_id long, vehicle_number long, route_number long, "
                                   "service_key string, direction int")
    got = {r.trip_id: tuple(r) for r in model.enrich_trips(trips, events).collect()}
    assert got == {1: (1, None, 10, "W", "1"), 2: (2, -1, 11, "Sunday", "0")}


def points(spark, rows):
    return spark.createDataFrame(rows, BREADCRUMB_SCHEMA)


def test_clock_window_edges(spark):
    pts = points(spark, [(dt.datetime(2023, 1, 9, 18, 0, 0), 45.5, -122.6, 1.0, 1),
                         (dt.datetime(2023, 1, 9, 18, 0, 1), 45.5, -122.6, 1.0, 1),
                         (dt.datetime(2023, 1, 9, 18, 0, 0, 500000), 45.5, -122.6, 1.0, 1),
                         (dt.datetime(2023, 1, 10, 11, 0, 0), 45.5, -122.6, 1.0, 1)])
    assert filters.time_of_day_filter(pts).count() == 1
    strict = filters.time_of_day_filter(pts, "00:00:00", "11:00:00", end_inclusive=False)
    assert strict.count() == 0


def test_radius_edges(spark):
    lat0, lon0 = filters.DEFAULT_CENTRE
    pts = points(spark, [(dt.datetime(2023, 1, 10, 9), lat0, lon0 + 0.01279, 1.0, 1),
                         (dt.datetime(2023, 1, 10, 9), lat0, lon0 + 0.01281, 1.0, 2),
                         (dt.datetime(2023, 1, 10, 9), None, lon0, 1.0, 3)])
    assert [r.trip_id for r in filters.radius_filter(pts).collect()] == [1]
    d = pts.select(ellipsoid_distance_m(F.col("latitude"), F.col("longitude"), lat0, lon0).alias("d"))
    near, far, _ = [r.d for r in d.collect()]
    assert 999.3 < near < 999.7 and 1000.9 < far < 1001.3


def test_area_visitors_returns_points_outside_the_box(spark):
    day = dt.datetime(2023, 1, 9, 10, 0)
    pts = points(spark, [(day, 45.51, -122.683, 1.0, 1), (day + dt.timedelta(minutes=5), 45.6, -122.5, 2.0, 1),
                         (day, 45.51, -122.683, 1.0, 2), (day, 45.6, -122.5, 1.0, 3)])
    trips = spark.createDataFrame([(1, 20, 1, "W", "0"), (2, 20, 1, "Weekday", "0"), (3, 20, 1, "W", "0")],
                                  TRIP_SCHEMA)
    got = [(r.trip_id, r.speed) for r in analyses.area_visitors(pts, trips).collect()]
    assert got == [(1, 1.0), (1, 2.0)]


def test_rush_hour_keeps_1800_and_drops_1801(spark):
    pts = points(spark, [(dt.datetime(2023, 1, 9, 18, 0, 0), 45.5, -122.6, 1.0, 1),
                         (dt.datetime(2023, 1, 9, 18, 0, 1), 45.5, -122.6, 1.0, 1),
                         (dt.datetime(2023, 1, 9, 16, 0, 0), 45.5, -122.6, 1.0, 1)])
    trips = spark.createDataFrame([(1, 20, 1, "W", "0")], TRIP_SCHEMA)
    got = [r.tstamp.time() for r in analyses.weekday_rush_hour(pts, trips).collect()]
    assert got == [dt.time(16, 0), dt.time(18, 0)]


def test_speed_styles(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (15.0,), (25.0,), (-3.9,), (20.5,)], "speed double")
    s = styles.truncated_speed(F.col("speed"))
    out = df.select(s.alias("s"), styles.speed_band(s).alias("band"), styles.ramp_channel(s, 0).alias("r"),
                    styles.ramp_radius(s).alias("radius")).collect()
    assert [r.s for r in out] == [9, 10, 15, 25, -3, 20]
    assert [r.band for r in out] == ["red", "orange", "yellow", "green", "red", "yellow"]
    assert out[0].r == 209 + (245 - 209) * 2 / 3 and out[4].r == 244.0 and out[5].r == 4.0
    assert out[0].radius == 5.0 and out[5].radius == 15.0
    assert math.isclose(out[2].radius, 5 + 10 * (1.75 ** 5 - 1) / (1.75 ** 10 - 1))


def test_service_key_style(spark):
    df = spark.createDataFrame([("W",), ("S",), ("U",), ("Weekday",), ("w",), (None,)], "k string")
    out = df.select(styles.service_key_colour(F.col("k")).alias("c"),
                    styles.service_key_radius(F.col("k")).alias("r")).collect()
    assert [(r.c, r.r) for r in out] == [("red", 3), ("green", 5), ("blue", 5), ("gray", 5), ("gray", 5),
                                         ("gray", 5)]


def test_date_labels(spark):
    pts = points(spark, [(dt.datetime(2023, 1, 12, 0, 0), 1.0, 1.0, 1.0, 1),
                         (dt.datetime(2023, 1, 19, 23, 59, 59), 1.0, 1.0, 1.0, 1),
                         (dt.datetime(2023, 1, 20, 0, 0), 1.0, 1.0, 1.0, 1)])
    assert col_values(filters.label_dates(pts), "label", order="tstamp") == ["rainy", "non-rainy", None]


def test_json_of_feature_properties(spark):
    from fleetcrumbs.sinks.export import geojson_features
    pts = spark.createDataFrame([("f", 2, 45.1234567, -122.7654321, 9.99, "2023-01-09 10:55:00", "7"),
                                 ("f", 3, 45.0, -122.0, -3.9, None, None),
                                 ("f", 4, 45.0, -122.0, float("nan"), None, None)],
                                "file_name string, line_no long, latitude double, longitude double, speed double, "
                                "tstamp string, trip_id string")
    out = geojson_features(pts).orderBy("line_no").collect()
    assert [r.speed for r in out] == [9, -3]
    assert (out[0].longitude, out[0].latitude) == (-122.765432, 45.123457)
    assert json.loads(out[0].properties) == {"speed": 9, "tstamp": "2023-01-09 10:55:00", "trip_id": "7"}
