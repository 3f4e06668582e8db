"""Landed inputs and written outputs: roster, payloads, pages, TSV files, GeoJSON documents."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

from pyspark.sql import functions as F

from fleetcrumbs.plans import analyses, exports, jobs
from fleetcrumbs.session import scratch_path
from fleetcrumbs.sinks.export import read_document, tsv_lines, write_lines
from fleetcrumbs.sources import landed
from fleetcrumbs.sources.tables import read_table

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)


def test_roster_lines_are_trimmed_and_deduplicated(spark):
    rows = [(1, "2913\r"), (2, " 2914\t\r"), (3, "\r"), (4, "2913\r"), (5, "2915")]
    got = landed.roster_read(spark.createDataFrame(rows, "line_no long, line string")).collect()
    assert sorted((r.vehicle_id, r.first_line_no) for r in got) == [("2913", 1), ("2914", 2), ("2915", 5)]


def test_payloads_explode_only_whole_arrays(spark):
    # Made-up landed bodies: good, empty, cut off, error text, null.
    bodies = ['[{"A": 1}, {"A": 2.0}]', "[]", '[{"A": 1}, {"A"', "Not Found", None]
    rows = [(i, "7", T0, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "fetch_id long, vehicle_id string, fetched_at timestamp, status int, body string")
    got = landed.payload_explode(df).orderBy("fetch_id", "element_no").collect()
    assert [(r.fetch_id, r.element_no, json.loads(r.value)) for r in got] == [(0, 0, {"A": 1}), (0, 1, {"A": 2.0})]


def test_published_sequence_follows_fetch_order(spark, small):
    msgs = landed.crumb_payload_publish(read_table(spark, small, "crumb_payloads"),
                                        read_table(spark, small, "roster")).collect()
    seqs = [r.ingest_seq for r in sorted(msgs, key=lambda r: (r.fetched_at, r.fetch_id, r.element_no))]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


PAGE = """<html><body><H2 class="t">Intro</H2><p>x</p>
<h2>Stop events for TRIP 7 on 2023-01-09</h2>
<TABLE border=1><tr><th>vehicle</th><th>c1</th><th>c2</th><th>route</th><th>direction</th><th>service</th></tr>
<tr><TD> 2913 </TD><td>a &amp; b</td><td>x<b>y</b></td><td>
15</td><td>0</td><td>W</td></tr>
<tr><td>2913</td><td>c</td><td>d</td><td>99</td><td>1</td><td>U</td></tr></TABLE>
<table><tr><th>only header</th></tr></table>
<h2>TRIP -7</h2><table><tr><th>a</th></tr><tr><td>1</td></tr></table>
</body></html>"""


def test_tsv_file_round_trip(spark, small):
    bc, tr = read_table(spark, small, "breadcrumb"), read_table(spark, small, "trip")
    layer = analyses.LAYERS["weekday_rush_hour"]
    out = scratch_path(spark, "tsv")
    write_lines(tsv_lines(layer.rows(bc, tr), layer.columns, layer.export_order), out)
    text = read_document(out)
    parsed = list(csv.reader(io.StringIO(text), delimiter="\t"))
    assert parsed[0] == list(layer.columns)
    expected = analyses.weekday_rush_hour(bc, tr).collect()
    assert len(parsed) - 1 == len(expected)
    stamps = [row[0] for row in parsed[1:]]
    assert stamps == sorted(stamps)
    assert sorted(float(row[3]) for row in parsed[1:]) == sorted(r.speed for r in expected)


def test_layers_are_valid_geojson(spark, small):
    out = scratch_path(spark, "layers")
    summary = exports.export_all_layers(spark, read_table(spark, small, "breadcrumb"),
                                        read_table(spark, small, "trip"), out)
    for r in summary.collect():
        doc = json.loads(read_document(os.path.join(out, f"{r.layer}.geojson")))
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == r.n_features
        tsv_text = read_document(os.path.join(out, f"{r.layer}.tsv"))
        assert len(tsv_text.splitlines()) == r.n_rows + 1


def test_collections_per_file(spark, small):
    docs = jobs.geojson_collection(spark, small).collect()
    feats = jobs.geojson_features(spark, small)
    counts = {r.file_name: r["count"] for r in feats.groupBy("file_name").count().collect()}
    for d in docs:
        doc = json.loads(d.document)
        assert len(doc["features"]) == d.n_features == counts.get(d.file_name, 0)
        nos = [f["properties"]["speed"] for f in doc["features"]]
        assert all(isinstance(s, int) for s in nos)


def test_feature_numbers_are_dense_per_file(spark, small):
    got = jobs.tsv_to_geojson(spark, small)
    per_file = got.groupBy("file_name").agg(F.min("feature_no").alias("lo"), F.max("feature_no").alias("hi"),
                                            F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_file)
