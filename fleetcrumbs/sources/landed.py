"""Landed fetches: the fleet roster and the per-vehicle breadcrumb responses.

The collector fetches one response per rostered vehicle and day and lands it
as a row ``(fetch_id, vehicle_id, fetched_at, status, body)``.  These jobs
turn the landed rows into messages and report what failed.  Vehicle ids are
compared as trimmed text; the roster is a small fixed list, and each join
against it lets adaptive execution choose a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.functions.strict_json import json_elements
from fleetcrumbs.functions.timecols import utc_date
from fleetcrumbs.operators.ordered import hour_range, with_row_number

# Characters trimmed from both ends of a vehicle id: space, tab, CR, LF.
ID_WHITESPACE = " \t\r\n"


def trimmed_id(c: Column) -> Column:
    return F.btrim(c, F.lit(ID_WHITESPACE))


def roster_read(roster: DataFrame) -> DataFrame:
    """Distinct vehicle ids of the roster lines, with the first line giving each."""
    return (roster.select(trimmed_id(F.col("line")).alias("vehicle_id"), "line_no")
            .where(F.length("vehicle_id") > 0)
            .groupBy("vehicle_id")
            .agg(F.min("line_no").alias("first_line_no")))


def payload_explode(payloads: DataFrame) -> DataFrame:
    """One row per element of every body that parses as a JSON array (status ignored)."""
    return (payloads.select("fetch_id", "vehicle_id", json_elements(F.col("body")).alias("__elems"))
            .where(F.col("__elems").isNotNull())
            .select("fetch_id", "vehicle_id", F.posexplode("__elems").alias("element_no", "value"))
            .select("fetch_id", "vehicle_id", F.col("element_no").cast("int"), "value"))


def rostered(df: DataFrame, vehicles: DataFrame, id_col: str = "vehicle_id") -> DataFrame:
    """Rows of ``df`` whose trimmed vehicle id is a rostered vehicle."""
    ids = vehicles.select(F.col("vehicle_id").alias("__rid"))
    return (df.join(ids, trimmed_id(F.col(id_col)) == F.col("__rid"), how="left_semi"))


def crumb_payload_publish(payloads: DataFrame, roster: DataFrame) -> DataFrame:
    """Messages of rostered vehicles' successful responses, one per reading.

    ``ingest_seq`` is unique and increases with ``(fetched_at, fetch_id,
    element_no)``.  Each payload is one numbering piece, so no task numbers
    more than one response.
    """
    vehicles = roster_read(roster)
    good = rostered(payloads.where(F.col("status") == 200), vehicles)
    elems = (good.select("fetch_id", "vehicle_id", "fetched_at", json_elements(F.col("body")).alias("__elems"))
             .where(F.col("__elems").isNotNull())
             .select("fetch_id", "vehicle_id", "fetched_at",
                     F.posexplode("__elems").alias("element_no", "value")))
    numbered = with_row_number(elems, piece=["fetched_at", "fetch_id"], order=["element_no"],
                               out="ingest_seq", start=0, coarse=[hour_range("fetched_at")])
    return numbered.select("ingest_seq", "fetch_id", "vehicle_id",
                           F.col("element_no").cast("int"), "value", "fetched_at")


def failed_vehicles(roster: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per fetch day, rostered vehicles whose fetch was missing, empty or unreadable.

    The grid is every roster vehicle times every fetch day present; the list of
    days is a scalar subquery, so the grid is an ``explode`` per vehicle.
    """
    vehicles = roster_read(roster).select("vehicle_id")
    days = payloads.select(utc_date(F.col("fetched_at")).alias("fetch_day"))
    all_days = days.agg(F.array_sort(F.collect_set("fetch_day"))).scalar()
    grid = vehicles.select("vehicle_id", F.explode(all_days).alias("fetch_day"))

    elems = json_elements(F.col("body"))
    cells = (payloads.select(trimmed_id(F.col("vehicle_id")).alias("vehicle_id"),
                             utc_date(F.col("fetched_at")).alias("fetch_day"),
                             ((F.col("status") == 200) & (F.size(elems) > 0)).alias("ok"),
                             (F.size(elems) == 0).alias("empty"))
             .groupBy("fetch_day", "vehicle_id")
             .agg(F.bool_or(F.coalesce("ok", F.lit(False))).alias("ok"),
                  F.bool_or(F.coalesce("empty", F.lit(False))).alias("empty"),
                  F.lit(True).alias("seen")))
    status = (F.when(F.col("ok"), F.lit("ok"))
              .when(F.col("empty"), F.lit("empty"))
              .when(F.col("seen"), F.lit("unparseable"))
              .otherwise(F.lit("missing")))
    return (grid.join(cells, on=["fetch_day", "vehicle_id"], how="left")
            .select("fetch_day", "vehicle_id", status.alias("status"))
            .where(F.col("status") != "ok"))


def message_counts(vehicles: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages per rostered vehicle (0 when none) plus a total row with a null vehicle."""
    per = messages.groupBy(trimmed_id(F.col("vehicle_id")).alias("vehicle_id")).agg(
        F.count(F.lit(1)).alias("n"))
    rows = (vehicles.select("vehicle_id")
            .join(per, on="vehicle_id", how="left")
            .select("vehicle_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_messages")))
    total = rows.agg(F.coalesce(F.sum("n_messages"), F.lit(0)).cast("bigint").alias("n_messages")) \
        .select(F.lit(None).cast("string").alias("vehicle_id"), "n_messages")
    return rows.unionByName(total)


# --- reference SQL (DuckDB) ---------------------------------------------------

_WS = "' ' || chr(9) || chr(13) || chr(10)"
ROSTER_SQL = (f"SELECT vehicle_id, min(line_no) AS first_line_no FROM (SELECT trim(line, {_WS}) AS vehicle_id, "
              f"line_no FROM roster) WHERE length(vehicle_id) > 0 GROUP BY vehicle_id")
_PAYLOADS = (f"SELECT trim(vehicle_id, {_WS}) AS vid, fetch_id, status, "
             f"DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS fetch_day, "
             f"coalesce(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', FALSE) "
             f"AS is_array, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' "
             f"THEN json_array_length(body) END AS n FROM crumb_payloads")
FAILED_VEHICLES_SQL = f"""
WITH v AS ({ROSTER_SQL}), p AS ({_PAYLOADS}),
cells AS (SELECT fetch_day, vid, bool_or(status = 200 AND is_array AND n > 0) AS ok,
                 bool_or(is_array AND n = 0) AS empty FROM p GROUP BY fetch_day, vid),
grid AS (SELECT d.fetch_day, v.vehicle_id FROM v CROSS JOIN (SELECT DISTINCT fetch_day FROM p) d)
SELECT g.fetch_day, g.vehicle_id,
       CASE WHEN c.ok THEN 'ok' WHEN c.empty THEN 'empty' WHEN c.vid IS NOT NULL THEN 'unparseable'
            ELSE 'missing' END AS status
FROM grid g LEFT JOIN cells c ON g.fetch_day = c.fetch_day AND g.vehicle_id = c.vid
WHERE NOT coalesce(c.ok, FALSE)
"""
MESSAGE_COUNTS_SQL = f"""
WITH v AS ({ROSTER_SQL}), p AS ({_PAYLOADS}),
per AS (SELECT v.vehicle_id, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_messages FROM v
        LEFT JOIN p ON p.vid = v.vehicle_id AND p.status = 200 AND p.is_array GROUP BY v.vehicle_id)
SELECT vehicle_id, n_messages FROM per UNION ALL SELECT NULL, CAST(sum(n_messages) AS BIGINT) FROM per
"""
