"""Stop visits from pages, their positions and the service report.  All pages and readings are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from fleetcrumbs.plans import stop_reports
from fleetcrumbs.sources import stop_visits

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)
PAGES = "page_id long, vehicle_id string, fetched_at timestamp, status int, body string"
HEADER = "<tr>" + "<th>x</th>" * 14 + "</tr>"


def stop(arrive=100, load=3, route=20, **other):
    cells = [2913, 50, "T 1", route, 0, "W", 90, arrive, 5, 777, 1, 2, 1, load]
    return "<tr>" + "".join(f"<td>{other.get(f'c{i}', c)}</td>" for i, c in enumerate(cells)) + "</tr>"


def page(number, *sections, seconds=0, vehicle="2913"):
    body = "".join(f"<h2>Stops of TRIP {trip}</h2><table>{rows}</table>" for trip, rows in sections)
    return number, vehicle, T0 + dt.timedelta(seconds=seconds), 200, body


def test_visits_and_refused_rows(spark):
    nested = stop(c9="<table><tr><td>7</td></tr></table>")  # one cell too many, and one more row of one cell
    pages = [page(1, ("7 on 2023-01-09", HEADER + stop() + stop(c4="x") + stop(arrive=130)), seconds=5),
             page(2, ("7 on 2023-01-10", HEADER + stop(arrive=999)), seconds=9),            # trip 7 again, later
             page(3, ("8 on 2023-02-30", HEADER + stop(c4=2 ** 40) + stop(c2="")), seconds=1),
             page(4, ("9", HEADER[:-14] + "</tr>" + stop()), ("10", HEADER + nested), seconds=1),
             page(5, ("11", HEADER + stop()), vehicle="1")]
    roster = spark.createDataFrame([(1, "2913")], "line_no long, line string")
    rows = stop_visits.stop_rows(spark.createDataFrame(pages, PAGES), roster)
    visits = stop_visits.stop_visits(rows)
    assert dict(visits.dtypes) == stop_visits.VISIT_COLUMNS
    assert sorted((r.trip_id, r.stop_no, str(r.service_date), r.arrive_time, r.train) for r in visits.collect()) == [
        (7, 1, "2023-01-09", 100, "T 1"), (7, 3, "2023-01-09", 130, "T 1"), (8, 2, "None", 100, "")]
    refused = rows.where("NOT accepted").select("page_id", "section_no", "stop_no").collect()
    assert sorted(map(tuple, refused)) == [(1, 0, 2), (3, 0, 1), (4, 0, 1), (4, 1, 1), (4, 1, 2)]


def visit_rows(spark, visits):
    """Visits given as (trip, stop number, arrival, scheduled, route)."""
    rows = [(t, n, None, 1, 0, "", r, 0, "W", s, a, 0, 5, 0, 2, 1, n) for t, n, a, s, r in visits]
    return spark.createDataFrame(rows, stop_visits.VISIT_SCHEMA)


@pytest.mark.parametrize("ranges", [None, 7])
def test_nearest_positions(spark, ranges):
    draw = random.Random(2)
    readings = [(i, draw.randint(1, 4), draw.choice([None, *range(0, 300, 10)]), draw.choice([None, 0.0, 45.5]),
                 draw.choice([0.0, float(i)])) for i in range(300)]
    readings += [(400, 9, 90, 45.5, 1.0), (401, 9, 110, 45.5, 2.0), (402, 9, 90, 45.5, 3.0)]
    visits = [(t, n, draw.randint(-5, 320), 0, 1) for t in (1, 2, 3, 5) for n in range(1, 12)] + [(9, 1, 100, 0, 1), (9, 2, 101, 0, 1)]
    found = stop_reports.nearest_positions(visit_rows(spark, visits), spark.createDataFrame(
        readings, "ingest_seq long, EVENT_NO_TRIP long, ACT_TIME long, GPS_LATITUDE double, GPS_LONGITUDE double"), ranges)
    want = {}
    for trip, number, arrival, *_ in visits:
        near = min(((abs(at - arrival), at, seq, lon) for seq, of, at, lat, lon in readings
                    if of == trip and at is not None and lat is not None and (lat or lon)), default=None)
        want[trip, number] = (near[1] - arrival, near[3]) if near else (None, None)
    assert {(r.trip_id, r.stop_no): (r.gap_s, r.longitude) for r in found.collect()} == want
    assert want[9, 1] == (-10, 1.0) and want[9, 2] == (9, 2.0) and want[5, 1] == (None, None)


def test_service_report(spark):
    visits = [(1, n, 100 + n, 100, 20) for n in range(1, 11)] + [(2, 1, 90, 100, 30), (1, 11, 100, 100, 30)]
    report = {r.route_number: r for r in stop_reports.route_service_report(visit_rows(spark, visits)).collect()}
    assert (report[20].p90_delay_s, report[20].mean_delay_s, report[20].n_trips, report[20].max_load) == (9, 5.5, 1, 10)
    assert (report[30].p90_delay_s, report[30].mean_delay_s, report[30].n_trips, report[30].service_date) == (0, -5.0, 2, None)
    assert sum(r.n_visits for r in report.values()) == 12 and sum(r.ons for r in report.values()) == 24


def test_running_times(spark):
    # Trip 1 takes 1 to 10 seconds between stops, lacks stop 12 and goes on; trip 2 arrives before it left.
    arrive = [100]
    for n in range(1, 11):
        arrive.append(arrive[-1] + n)
    rows = [(1, n + 1, None, 1, a, "", 20, 0, "W", 10 * n, a, 0, 5, 0, 2, 1, 1) for n, a in enumerate(arrive)]
    rows += [(1, 13, None, 1, 900, "", 20, 0, "W", 0, 900, 0, 6, 0, 2, 1, 1)]
    rows += [(2, 1, None, 1, 90000, "", 30, 1, "w", 50, 0, 0, 7, 0, 2, 1, 1), (2, 2, None, 1, 0, "", 30, 1, "w", 20, 89990, 0, 8, 0, 2, 1, 1)]
    found = stop_reports.stop_running_times(spark.createDataFrame(rows, stop_visits.VISIT_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(20, 0, "W", 0, 5, 5, 10, 5.5, 10.0, 9), (30, 1, "w", 25, 7, 8, 1, -10.0, -30.0, -10)]
