"""The piece-wise ordered scans equal a brute-force scan, whatever the piece size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcrumbs.operators.derive import derive_speed
from fleetcrumbs.operators.ordered import (in_ranges, with_forward_fill, with_group_neighbours, with_neighbours,
                                           with_row_number, with_running)

ROWS = st.lists(
    st.tuples(st.integers(0, 3),                      # group
              st.integers(0, 40),                     # order key (ties allowed)
              st.one_of(st.none(), st.integers(-5, 5))),  # value, sometimes null
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, piece_size):
    data = [(g, k, i, v, k // piece_size) for i, (g, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "g long, k long, seq long, v long, piece long")


def brute_order(rows):
    """Row indexes per group in (k, seq) order."""
    by_group = {}
    for i, (g, k, _) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0])):
        by_group.setdefault(g, []).append(i)
    return by_group


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 50))
def test_neighbours(spark, rows, piece_size):
    df = with_neighbours(frame(spark, rows, piece_size), group=["g"], piece=["piece"],
                         order=["k", "seq"], values=["v", "seq"])
    got = {r.seq: (r.prev_seq, r.next_seq, r.prev_v, r.next_v, r.has_prev, r.has_next) for r in df.collect()}
    want = {}
    for idxs in brute_order(rows).values():
        for pos, i in enumerate(idxs):
            p = idxs[pos - 1] if pos > 0 else None
            n = idxs[pos + 1] if pos + 1 < len(idxs) else None
            want[i] = (p, n, rows[p][2] if p is not None else None, rows[n][2] if n is not None else None,
                       p is not None, n is not None)
    assert got == want


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 50))
def test_forward_fill(spark, rows, piece_size):
    df = with_forward_fill(frame(spark, rows, piece_size), group=["g"], piece=["piece"],
                           order=["k", "seq"], value="v", out="filled")
    got = {r.seq: r.filled for r in df.collect()}
    want = {}
    for idxs in brute_order(rows).values():
        values = [rows[i][2] for i in idxs]
        first = next((v for v in values if v is not None), None)
        last = None
        for i, v in zip(idxs, values):
            last = v if v is not None else last
            want[i] = last if last is not None else first
    assert got == want


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 50))
def test_row_numbers(spark, rows, piece_size):
    df = with_row_number(frame(spark, rows, piece_size), piece=["piece"], order=["k", "seq"],
                         out="n", start=1, group=["g"])
    got = {r.seq: r.n for r in df.collect()}
    want = {i: pos + 1 for idxs in brute_order(rows).values() for pos, i in enumerate(idxs)}
    assert got == want
    whole = with_row_number(frame(spark, rows, piece_size), piece=["piece"], order=["k", "seq"], out="n")
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    assert {r.seq: r.n for r in whole.collect()} == {i: pos + 1 for pos, i in enumerate(ordered)}



def brute_groups(rows, grouped):
    """Row indexes per group in (k, seq) order; one group of all rows when not grouped."""
    return brute_order(rows) if grouped else {0: sorted(range(len(rows)), key=lambda i: (rows[i][1], i))}


def coarse_of(coarse_size):
    return [F.floor(F.col("piece") / F.lit(coarse_size))]


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 12), coarse_size=st.integers(1, 5), grouped=st.booleans())
def test_neighbours_over_coarse_ranges(spark, rows, piece_size, coarse_size, grouped):
    df = with_neighbours(frame(spark, rows, piece_size), group=["g"] if grouped else [], piece=["piece"],
                         order=["k", "seq"], values=["seq"], coarse=coarse_of(coarse_size))
    got = {r.seq: (r.prev_seq, r.next_seq) for r in df.collect()}
    want = {}
    for idxs in brute_groups(rows, grouped).values():
        for pos, i in enumerate(idxs):
            want[i] = (idxs[pos - 1] if pos > 0 else None, idxs[pos + 1] if pos + 1 < len(idxs) else None)
    assert got == want


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 12), coarse_size=st.integers(1, 5), grouped=st.booleans())
def test_forward_fill_over_coarse_ranges(spark, rows, piece_size, coarse_size, grouped):
    df = with_forward_fill(frame(spark, rows, piece_size), group=["g"] if grouped else [], piece=["piece"],
                           order=["k", "seq"], value="v", out="filled", coarse=coarse_of(coarse_size))
    got = {r.seq: r.filled for r in df.collect()}
    want = {}
    for idxs in brute_groups(rows, grouped).values():
        values = [rows[i][2] for i in idxs]
        first = next((v for v in values if v is not None), None)
        last = None
        for i, v in zip(idxs, values):
            last = v if v is not None else last
            want[i] = last if last is not None else first
    assert got == want


@SETTINGS
@given(rows=ROWS, piece_size=st.integers(1, 12), coarse_size=st.integers(1, 5), grouped=st.booleans())
def test_row_numbers_over_coarse_ranges(spark, rows, piece_size, coarse_size, grouped):
    df = with_row_number(frame(spark, rows, piece_size), piece=["piece"], order=["k", "seq"], out="n",
                         start=1, group=["g"] if grouped else [], coarse=coarse_of(coarse_size))
    got = {r.seq: r.n for r in df.collect()}
    want = {i: pos + 1 for idxs in brute_groups(rows, grouped).values() for pos, i in enumerate(idxs)}
    assert got == want

def test_partitioning_does_not_change_derived_readings(spark, small):
    from fleetcrumbs.operators.derive import derive_all
    from fleetcrumbs.sources.messages import breadcrumb_decode
    from fleetcrumbs.sources.tables import read_table
    decoded = breadcrumb_decode(read_table(spark, small, "crumb_messages"))
    cols = ["ingest_seq", "op_date", "filled", "tstamp", "speed", "service_key"]
    base = sorted(derive_all(decoded).select(*cols).collect())
    tiny = sorted(derive_all(decoded.repartition(5), fill_piece_rows=7)
                  .select(*cols).collect())
    assert base == tiny


def test_hot_trip_is_split_over_ranges(spark):
    """One made-up trip whose 4,000 readings share a minute: its speeds come from several ranges of rows."""
    readings = spark.range(4000).select(
        F.col("id").alias("ingest_seq"), F.lit(9).cast("long").alias("EVENT_NO_TRIP"), (F.col("id") % 60).alias("ACT_TIME"),
        F.expr("timestamp_ntz'2023-01-09 10:00:00' + make_dt_interval(0, 0, 0, id % 60)").alias("tstamp"),
        ((F.col("id") % 60) * 3.0).cast("double").alias("METERS"))
    whole, cut = (sorted(derive_speed(readings, ranges).select("ingest_seq", "speed").collect()) for ranges in (1, 8))
    assert whole == cut and {r.speed for r in cut} == {0.0, 3.0}


@SETTINGS
@given(rows=ROWS, group_rows=st.integers(1, 12))
def test_neighbours_of_small_and_large_groups(spark, rows, group_rows):
    df = with_group_neighbours(frame(spark, rows, 1), group=["g"], order=["k", "seq"], values=["seq", "v"], group_rows=group_rows)
    got = sorted((r.seq, r.prev_seq, r.next_seq, r.has_prev, r.has_next) for r in df.collect())
    want = []
    for idxs in brute_order(rows).values():
        for p, i, n in zip([None, *idxs], idxs, [*idxs[1:], None]):
            want.append((i, p, n, p is not None, n is not None))
    assert got == sorted(want)


def test_speeds_of_ordinary_trips_take_one_shuffle(spark):
    readings = spark.range(40).select(
        F.col("id").alias("ingest_seq"), (F.col("id") % 4).alias("EVENT_NO_TRIP"), F.col("id").alias("ACT_TIME"),
        F.expr("timestamp_ntz'2023-01-09 10:00:00' + make_dt_interval(0, 0, 0, id)").alias("tstamp"),
        (F.col("id") * 3.0).alias("METERS"))
    speeds = derive_speed(readings)
    assert speeds._jdf.queryExecution().sparkPlan().toString().count("Window") == 1
    assert speeds._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.speed for r in speeds.collect()} == {3.0}


def test_only_missing_dates_are_filled_and_repeated_numbers_stay(spark):
    from fleetcrumbs.operators.derive import fill_operating_date
    days = [(0, None), (1, "2023-01-09"), (2, None), (2, None), (3, "2023-01-10"), (9, None)]
    parsed = spark.createDataFrame(days, "ingest_seq long, day string").select("ingest_seq", F.to_date("day").alias("op_date"))
    got = sorted((r.ingest_seq, r.op_date.day, r.filled) for r in fill_operating_date(parsed, 2).collect())
    assert got == [(0, 9, True), (1, 9, False), (2, 9, True), (2, 9, True), (3, 10, False), (9, 10, True)]
