"""The daily loads: breadcrumb messages into ``trip``/``breadcrumb``, stop messages into ``stop_event``.

A load is idempotent.  It appends only keys the store lacks, so running it
again on the same messages, or replaying a micro-batch after a failure,
appends nothing.  The rows to append are checkpointed (to the shared
``spark.checkpoint.dir``) before they are written, because they were computed
by comparing against the very table they are appended to, and because a
reliable copy survives the loss of the executors that computed it.  Trips are
appended before points, so a crash between the two leaves no point without
its trip, and the rerun's anti join finishes the job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.operators import model
from fleetcrumbs.operators.clean import (MAX_SPEED, clean_points, crumb_rejects,
                                         has_gps, loadable, passes_speed_cap)
from fleetcrumbs.operators.derive import derive_all
from fleetcrumbs.operators.quality import (check_time_uniformity, check_trip_runs,
                                           validation_report)
from fleetcrumbs.session import run_together, staged
from fleetcrumbs.sinks.store import TableStore
from fleetcrumbs.sources.messages import decoding_to_keep, with_stop_decoding
from fleetcrumbs.schemas import CRUMB_FIELDS

# What cleaning, rejects and the audit need of a derived reading.
DERIVED_COLUMNS = ["ingest_seq", "EVENT_NO_TRIP", "VEHICLE_ID", "ACT_TIME", "GPS_LATITUDE", "GPS_LONGITUDE",
                   "tstamp", "speed", "service_key"]

AUDIT_COLUMNS = ["received", "undecodable", "removed_speed", "removed_gps", "rejected",
                 "staged_points", "duplicates", "already_stored", "inserted_points",
                 "staged_trips", "inserted_trips"]


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass
class CrumbLoadResult:
    load_id: str
    points: DataFrame     # rows appended to breadcrumb
    trips: DataFrame      # rows appended to trip
    audit: DataFrame      # one row of load counts


def _fixed(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return staged(df, kind)


def crumb_batch_load(spark: SparkSession, messages: DataFrame, store: TableStore,
                     load_id: str | None = None, max_speed: float = MAX_SPEED) -> CrumbLoadResult:
    """Decode, check, derive, clean, deduplicate and append one batch of breadcrumb messages.

    ``messages`` has ``ingest_seq, arrival_ts, value``.  Writes the validation
    findings, batch checks, rejects and audit of this load to side tables, then
    the new trips, then the new points.
    """
    load_id = load_id or new_load_id("crumbs")
    # Every message is parsed once and kept with its decoded flag; the date
    # fill and the message checks read the decoded readings several times and the
    # derived readings feed every later step, so each is computed once and
    # kept on reliable storage.
    decoding = _fixed(decoding_to_keep(messages), "decoding")
    decoded = decoding.where("decoded").select("ingest_seq", "arrival_ts", *CRUMB_FIELDS)
    derived = _fixed(derive_all(decoded).select(*DERIVED_COLUMNS), "derived")

    undecodable = decoding.where(~F.col("decoded")).select("ingest_seq", "value")
    cleaned = clean_points(derived, max_speed)
    checks = (check_time_uniformity(spark, cleaned)
              .select(F.lit("check_time_uniformity").alias("rule"),
                      F.to_json(F.struct("mean_count", "std_count")).alias("observed"),
                      F.col("skewed").alias("flagged"))
              .unionByName(check_trip_runs(cleaned)
                           .select(F.lit("check_trip_runs").alias("rule"),
                                   F.to_json(F.struct("n_runs", "n_trips")).alias("observed"),
                                   F.col("interleaved").alias("flagged"))))

    def append_new_rows():
        load_trips = model.dedupe_trips(cleaned)
        load_points = model.dedupe_breadcrumbs(cleaned)
        trips = _fixed(model.trip_insert_new(load_trips, store.read("trip")), "new-trips")
        points = _fixed(model.breadcrumb_insert_new(load_points, store.read_days("breadcrumb", cleaned)),
                        "new-points")
        store.append("trip", trips, load_id)          # trips before the points that refer to them
        store.append("breadcrumb", points, load_id)
        return trips, points

    # The side tables and the appends only read the derived readings, so they
    # run as concurrent jobs.
    (new_trips, new_points), *_ = run_together(
        append_new_rows,
        lambda: store.write_side("findings", validation_report(decoded), load_id),
        lambda: store.write_side("rejects", crumb_rejects(messages, undecodable, derived, max_speed), load_id),
        lambda: store.write_side("batch_checks", checks, load_id))

    audit = _audit(spark, store, load_id, derived, cleaned, new_trips, new_points, max_speed)
    store.write_side("audit", audit, load_id)
    return CrumbLoadResult(load_id, new_points, new_trips, audit)


def _audit(spark, store, load_id, derived, cleaned, new_trips, new_points, max_speed) -> DataFrame:
    """One row of counts; the laws ``received = undecodable + removed_speed + removed_gps +
    rejected + staged_points`` and ``staged_points = duplicates + already_stored +
    inserted_points`` hold by construction.  Counts come from the checkpointed
    readings and the written tables, never from a second pass over the messages."""
    cap = passes_speed_cap(max_speed)
    mid = derived.agg(
        F.count(F.lit(1)).alias("decoded"),
        F.count_if(~cap).alias("removed_speed"),
        F.count_if(cap & ~has_gps()).alias("removed_gps"),
        F.count_if(cap & has_gps() & ~loadable()).alias("rejected"),
        F.count_if(cap & has_gps() & loadable()).alias("staged_points")).first()
    rejects = store.read_side("rejects")
    undecodable = 0 if rejects is None else rejects.where(
        (F.col("load_id") == load_id) & (F.col("reason") == "undecodable")).count()
    keys = {"points": cleaned.select("tstamp", "trip_id").distinct().count(),
            "trips": cleaned.select("trip_id").distinct().count()}
    inserted_points = new_points.count()
    row = {
        "received": mid["decoded"] + undecodable, "undecodable": undecodable,
        "removed_speed": mid["removed_speed"], "removed_gps": mid["removed_gps"],
        "rejected": mid["rejected"], "staged_points": mid["staged_points"],
        "duplicates": mid["staged_points"] - keys["points"],
        "already_stored": keys["points"] - inserted_points,
        "inserted_points": inserted_points,
        "staged_trips": keys["trips"],
        "inserted_trips": new_trips.count(),
    }
    schema = ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS)
    return spark.createDataFrame([tuple(int(row[c]) for c in AUDIT_COLUMNS)], schema)


@dataclass
class StopLoadResult:
    load_id: str
    events: DataFrame    # rows appended to stop_event
    refused: DataFrame   # refused messages with their text


def stop_event_load(spark: SparkSession, messages: DataFrame, store: TableStore,
                    load_id: str | None = None) -> StopLoadResult:
    """Decode stop messages, quarantine refused ones, append first events of unseen trips."""
    load_id = load_id or new_load_id("stops")
    decoding = with_stop_decoding(messages)
    accepted = decoding.where("accepted").drop("value", "accepted")
    refused = decoding.where(~F.col("accepted")).select("ingest_seq", "value")
    store.write_side("stop_rejects", refused, load_id)
    new_events = _fixed(model.stop_event_insert_new(accepted, store.read("stop_event")), "new-events")
    store.append("stop_event", new_events, load_id)
    return StopLoadResult(load_id, new_events, refused)


def enriched_trip_view(store: TableStore) -> DataFrame:
    """Trips as the analyses see them: stored trips enriched from stored stop events.

    A view rather than an update, so the order of the two loads does not
    matter and the trip table stays append-only.
    """
    return model.enrich_trips(store.read("trip"), store.read("stop_event"))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from fleetcrumbs.operators.clean import CLEAN_READINGS_SQL
    from fleetcrumbs.operators.derive import DERIVED_READINGS_SQL
    from fleetcrumbs.operators.model import NEW_POINTS_SQL, NEW_TRIPS_SQL
    from fleetcrumbs.sources.messages import UNDECODABLE_MESSAGES_SQL
    cap = f"coalesce(EVENT_NO_TRIP IS NULL OR speed <= {MAX_SPEED}, FALSE)"
    gps = "(GPS_LATITUDE IS NOT NULL AND GPS_LONGITUDE IS NOT NULL)"
    keys = "(EVENT_NO_TRIP IS NOT NULL AND tstamp IS NOT NULL)"
    d = f"({DERIVED_READINGS_SQL})"
    c = f"({CLEAN_READINGS_SQL})"
    return f"""
SELECT received, undecodable, removed_speed, removed_gps, rejected, staged_points,
       staged_points - distinct_points AS duplicates, distinct_points - inserted_points AS already_stored,
       inserted_points, staged_trips, inserted_trips
FROM (SELECT
  (SELECT count(*) FROM crumb_messages) AS received,
  (SELECT count(*) FROM ({UNDECODABLE_MESSAGES_SQL})) AS undecodable,
  (SELECT count(*) FROM {d} WHERE NOT {cap}) AS removed_speed,
  (SELECT count(*) FROM {d} WHERE {cap} AND NOT {gps}) AS removed_gps,
  (SELECT count(*) FROM {d} WHERE {cap} AND {gps} AND NOT {keys}) AS rejected,
  (SELECT count(*) FROM {c}) AS staged_points,
  (SELECT count(*) FROM (SELECT DISTINCT tstamp, trip_id FROM {c})) AS distinct_points,
  (SELECT count(*) FROM ({NEW_POINTS_SQL})) AS inserted_points,
  (SELECT count(DISTINCT trip_id) FROM {c}) AS staged_trips,
  (SELECT count(*) FROM ({NEW_TRIPS_SQL})) AS inserted_trips)
"""


LOAD_AUDIT_SQL = _sql()
