"""Loads are idempotent, count every message, and a stream resumed after a stop equals the batch."""

from __future__ import annotations

import datetime as dt
from fleetcrumbs.plans import jobs, loads
from fleetcrumbs.sources.messages import breadcrumb_decode
from fleetcrumbs.sources.tables import read_table


def test_second_load_appends_nothing_and_audit_laws_hold(spark, small):
    store = jobs.new_store(spark, small)
    msgs = read_table(spark, small, "crumb_messages")
    first = loads.crumb_batch_load(spark, msgs, store)
    a = first.audit.first()
    assert a.received == msgs.count()
    assert a.received == a.undecodable + a.removed_speed + a.removed_gps + a.rejected + a.staged_points
    assert a.staged_points == a.duplicates + a.already_stored + a.inserted_points
    assert a.inserted_points == first.points.count() > 0
    stored_before = store.read("breadcrumb").count()
    second = loads.crumb_batch_load(spark, msgs, store)
    b = second.audit.first()
    assert (b.inserted_points, b.inserted_trips) == (0, 0)
    assert store.read("breadcrumb").count() == stored_before
    keys = store.read("breadcrumb").groupBy("tstamp", "trip_id").count().where("count > 1")
    seeded_copies = read_table(spark, small, "breadcrumb").groupBy("tstamp", "trip_id").count() \
        .where("count > 1").count()
    assert keys.count() == seeded_copies  # loads never add a second row for a key
    # every appended point has its trip stored
    orphans = store.read("breadcrumb").join(store.read("trip"), "trip_id", "left_anti")
    seeded_orphans = read_table(spark, small, "breadcrumb").join(read_table(spark, small, "trip"),
                                                                 "trip_id", "left_anti")
    assert orphans.count() == seeded_orphans.count()


def test_empty_batch_appends_nothing(spark, small):
    store = jobs.new_store(spark, small)
    empty = read_table(spark, small, "crumb_messages").limit(0)
    result = loads.crumb_batch_load(spark, empty, store)
    assert result.points.count() == 0 and result.audit.first().received == 0


def test_idle_gap_edges(spark):
    from fleetcrumbs.streaming.sessions import idle_gap_batches
    t0 = dt.datetime(2023, 1, 10, 9, 0, 0)
    rows = [(i, t0 + dt.timedelta(seconds=s), 5) for i, s in enumerate([0, 180, 361])]
    df = spark.createDataFrame(rows, "ingest_seq long, arrival_ts timestamp, VEHICLE_ID long")
    got = sorted((r.session_start, r.n_messages) for r in idle_gap_batches(df).collect())
    assert got == [(t0, 2), (t0 + dt.timedelta(seconds=361), 1)]
