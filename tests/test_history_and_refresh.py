"""Versions of stop events, styled layers and the whole daily run.  All messages and points are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from fleetcrumbs.plans import exports
from fleetcrumbs.schemas import BREADCRUMB_SCHEMA, TRIP_SCHEMA
from fleetcrumbs.session import scratch_path
from fleetcrumbs.sinks.export import read_document

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)


def test_styled_layers(spark):
    at = dt.datetime(2023, 1, 16, 8, 0, 0), dt.datetime(2023, 1, 16, 17, 0, 0)
    points = [(t, 45.515, -122.68, 12.9, 5) for t in at] + [(at[1], 45.515, -122.68, float("nan"), 5)]
    out = scratch_path(spark, "styled")
    found = exports.styled_layer_export(spark.createDataFrame(points, BREADCRUMB_SCHEMA), spark.createDataFrame(
        [(5, 20, 1, "W", "0")], TRIP_SCHEMA), out).collect()
    styles = {r.layer: (r.speed, r.colour, r.red, r.radius) for r in found}
    assert styles["weekday_rush_hour"] == (12, "orange", None, 3.0) and len(found) == len(styles)
    assert styles["service_day_area"] == (12, "red", None, 3.0)
    drawn = json.loads(read_document(f"{out}/weekday_rush_hour.geojson"))["features"]
    assert [(f["properties"]["colour"], f["properties"]["radius"], "red" in f["properties"]) for f in drawn] == [("orange", 3.0, False)]
    assert json.loads(read_document(f"{out}/trip_trace.geojson"))["features"] == []
