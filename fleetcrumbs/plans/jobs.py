"""Jobs over a folder of tables: one function per published query, each ``(spark, tables_dir)``.

``tables_dir`` holds the feeds (``crumb_messages``, ``stop_messages``,
``crumb_payloads``, ``stop_pages``, ``roster``, ``tsv_lines``) and the stored
tables (``trip``, ``breadcrumb``, ``stop_event``) as ``<name>.parquet``.
Jobs that write do so in a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``), read the stored tables where they lie, and return
what they appended or wrote; their results are read from reliable storage, not
recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.functions import styles
from fleetcrumbs.operators import clean, derive, filters, history, model, quality
from fleetcrumbs.plans import analyses, exports, loads, refresh, stop_reports, summaries
from fleetcrumbs.schemas import BREADCRUMB_COLUMNS, CRUMB_FIELDS
from fleetcrumbs.session import scratch_path, staged
from fleetcrumbs.sinks import export as export_sink
from fleetcrumbs.sinks.jdbc import JdbcTarget
from fleetcrumbs.sinks.jdbc import jdbc_load as jdbc_bulk_load
from fleetcrumbs.sinks.store import TableStore
from fleetcrumbs.sources import landed, messages, stop_pages, stop_visits, tsv
from fleetcrumbs.sources.tables import STORED_TABLES, read_table
from fleetcrumbs.streaming import loads as stream_loads
from fleetcrumbs.streaming import positions
from fleetcrumbs.streaming.sessions import idle_gap_batches as sessions_of

# --- shared inputs ------------------------------------------------------


def _table(spark, d, name):
    return read_table(spark, d, name)


def _decoded(spark: SparkSession, d: str) -> DataFrame:
    return messages.breadcrumb_decode(_table(spark, d, "crumb_messages"))


def _decoded_once(spark: SparkSession, d: str) -> DataFrame:
    """Decoded readings kept on shared storage: the ordered scans read them twice."""
    kept = staged(messages.decoding_to_keep(_table(spark, d, "crumb_messages")), "decoding")
    return kept.where("decoded").select("ingest_seq", "arrival_ts", *CRUMB_FIELDS)


def _derived(spark: SparkSession, d: str) -> DataFrame:
    return derive.derive_all(_decoded_once(spark, d))


def _cleaned(spark: SparkSession, d: str) -> DataFrame:
    return clean.clean_points(_derived(spark, d))


def new_store(spark: SparkSession, d: str, kind: str = "store") -> TableStore:
    """A store for new rows under the checkpoint folder, over the stored tables of ``d`` where they lie."""
    return TableStore(spark, scratch_path(spark, kind), base={name: _table(spark, d, name) for name in STORED_TABLES})


# --- analyses -------------------------------------------------------------


def trip_trace(spark, d):
    return analyses.trip_trace(_table(spark, d, "breadcrumb"))


def route_trip_window(spark, d):
    return analyses.route_trip_window(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


def area_visitors(spark, d):
    return analyses.area_visitors(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


def near_landmark(spark, d):
    return analyses.near_landmark(_table(spark, d, "breadcrumb"))


def weather_comparison(spark, d):
    return analyses.weather_comparison(_table(spark, d, "breadcrumb"))


def service_day_area(spark, d):
    return analyses.service_day_area(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


def weekday_rush_hour(spark, d):
    return analyses.weekday_rush_hour(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


def trip_summary(spark, d):
    return summaries.trip_summary(_table(spark, d, "breadcrumb"))


def route_day_activity(spark, d):
    trips = model.enrich_trips(_table(spark, d, "trip"), _table(spark, d, "stop_event"))
    return summaries.route_day_activity(_table(spark, d, "breadcrumb"), trips)


def speed_grid(spark, d):
    return summaries.speed_grid(_table(spark, d, "breadcrumb"))


def route_headways(spark, d):
    return summaries.route_headways(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


# --- map styles -------------------------------------------------------------


def _finite_points(spark, d):
    bc = _table(spark, d, "breadcrumb")
    return bc.where(styles.is_finite(F.col("speed")))


def speed_bands(spark, d):
    pts = _finite_points(spark, d)
    return pts.select("tstamp", "trip_id", styles.speed_band(styles.truncated_speed(F.col("speed"))).alias("band"))


def speed_ramp(spark, d, r_low: float = 5.0, r_high: float = 15.0):
    s = styles.truncated_speed(F.col("speed"))
    return _finite_points(spark, d).select(
        "tstamp", "trip_id",
        styles.ramp_channel(s, 0).alias("red"), styles.ramp_channel(s, 1).alias("green"),
        styles.ramp_channel(s, 2).alias("blue"), styles.ramp_radius(s, r_low, r_high).alias("radius"))


def service_key_style(spark, d):
    pts = filters.points_with_trip(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))
    return pts.select("tstamp", "trip_id", styles.service_key_colour(F.col("service_key")).alias("colour"),
                      styles.service_key_radius(F.col("service_key")).alias("radius"))


# --- derivations and cleaning ---------------------------------------------


def breadcrumb_decode(spark, d):
    return _decoded(spark, d)


def parse_operating_date(spark, d):
    return derive.parse_operating_date(_decoded(spark, d)).select("ingest_seq", "op_date")


def fill_operating_date(spark, d):
    parsed = derive.parse_operating_date(_decoded_once(spark, d))
    return derive.fill_operating_date(parsed).select("ingest_seq", "op_date", "filled")


def fill_date_per_vehicle(spark, d, share=("VEHICLE_ID",)):
    parsed = derive.parse_operating_date(_decoded_once(spark, d))
    return derive.fill_date_within(parsed, share).select("ingest_seq", "op_date", "filled")


def _stamped(spark, d):
    parsed = derive.parse_operating_date(_decoded_once(spark, d))
    return derive.derive_timestamp(derive.fill_operating_date(parsed))


def derive_timestamp(spark, d):
    return _stamped(spark, d).select("ingest_seq", "tstamp")


def derive_speed(spark, d):
    return (derive.derive_speed(_stamped(spark, d))
            .where(F.col("EVENT_NO_TRIP").isNotNull())
            .select("ingest_seq", F.col("EVENT_NO_TRIP").alias("trip_id"), "speed"))


def derive_service_key(spark, d):
    return derive.derive_service_key(_stamped(spark, d)).select("ingest_seq", "service_key")


def speed_cap(spark, d, max_speed: float = clean.MAX_SPEED):
    sped = derive.derive_speed(_stamped(spark, d))
    return (clean.speed_cap(sped, max_speed)
            .select("ingest_seq", F.col("EVENT_NO_TRIP").alias("trip_id"), "speed"))


def drop_null_gps(spark, d):
    return (clean.drop_null_gps(_decoded(spark, d))
            .select("ingest_seq", F.col("GPS_LATITUDE").alias("latitude"),
                    F.col("GPS_LONGITUDE").alias("longitude")))


def crumb_clean_points(spark, d):
    return _cleaned(spark, d).drop("ACT_TIME")


def crumb_rejects(spark, d):
    """Quarantine the rejects in a fresh store and return them."""
    msgs = _table(spark, d, "crumb_messages")
    rejects = clean.crumb_rejects(msgs, messages.breadcrumb_undecodable(msgs), _derived(spark, d))
    store = TableStore(spark, scratch_path(spark, "rejects"))
    store.write_side("rejects", rejects, "rejects")
    return store.read_side("rejects").drop("load_id")


def label_dates(spark, d):
    return filters.label_dates(_table(spark, d, "breadcrumb"))


def time_of_day_filter(spark, d):
    return filters.time_of_day_filter(_table(spark, d, "breadcrumb"))


def date_filter(spark, d):
    return filters.date_filter(_table(spark, d, "breadcrumb"))


def bbox_filter(spark, d):
    return filters.bbox_filter(_table(spark, d, "breadcrumb"))


def radius_filter(spark, d):
    return filters.radius_filter(_table(spark, d, "breadcrumb"))


def trips_through_area(spark, d):
    return filters.trips_through_area(_table(spark, d, "breadcrumb"))


def points_with_trip(spark, d):
    return filters.points_with_trip(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"))


# --- shaping and keep-first -----------------------------------------------------


def breadcrumb_projection(spark, d):
    return model.breadcrumb_projection(_cleaned(spark, d))


def trip_projection(spark, d):
    return model.trip_projection(_cleaned(spark, d))


def dedupe_trips(spark, d):
    return model.dedupe_trips(_cleaned(spark, d))


def dedupe_breadcrumbs(spark, d):
    return model.dedupe_breadcrumbs(_cleaned(spark, d))


def trip_coverage(spark, d):
    return model.trip_coverage(_table(spark, d, "trip"), _table(spark, d, "breadcrumb"), _table(spark, d, "stop_event"))


def referential_filter(spark, d):
    cleaned = _cleaned(spark, d)
    return model.referential_filter(model.dedupe_breadcrumbs(cleaned), model.dedupe_trips(cleaned),
                                    _table(spark, d, "trip"))


def enrich_trips(spark, d):
    return model.enrich_trips(_table(spark, d, "trip"), _table(spark, d, "stop_event"))


def trip_insert_new(spark, d):
    """Append the load's unseen trips to the stored trips."""
    store = new_store(spark, d, "trips")
    new = staged(model.trip_insert_new(model.dedupe_trips(_cleaned(spark, d)), store.read("trip")))
    store.append("trip", new, "load")
    return store.appended("trip", "load")


def breadcrumb_insert_new(spark, d):
    """Append the load's unseen points to the stored points, of which only the days the load touches are read."""
    store = new_store(spark, d, "points")
    points = staged(model.dedupe_breadcrumbs(_cleaned(spark, d)), "points")
    new = staged(model.breadcrumb_insert_new(points, store.read_days("breadcrumb", points)))
    store.append("breadcrumb", new, "load")
    return store.appended("breadcrumb", "load")


def _decoded_stops(spark, d):
    return messages.stop_decode(_table(spark, d, "stop_messages"))


def stop_event_insert_new(spark, d):
    """Append first stop events of unseen trips to the stored events."""
    store = new_store(spark, d, "stops")
    new = staged(model.stop_event_insert_new(_decoded_stops(spark, d), store.read("stop_event")))
    store.append("stop_event", new, "load")
    return store.appended("stop_event", "load")


# --- quality checks ---------------------------------------------------------------


def check_required(spark, d):
    return quality.check_required(_decoded(spark, d))


def check_act_time(spark, d):
    return quality.check_act_time(_decoded(spark, d))


def check_meters(spark, d):
    return quality.check_meters(_decoded(spark, d))


def check_hdop(spark, d):
    return quality.check_hdop(_decoded(spark, d))


def check_zero_gps(spark, d):
    return quality.check_zero_gps(_decoded(spark, d))


def check_monotonic_meters(spark, d):
    return quality.check_monotonic_meters(_decoded_once(spark, d))


def check_one_vehicle(spark, d):
    return quality.check_one_vehicle(_decoded(spark, d))


def check_time_uniformity(spark, d):
    return quality.check_time_uniformity(spark, _cleaned(spark, d))


def check_trip_runs(spark, d):
    return quality.check_trip_runs(_cleaned(spark, d))


def validation_report(spark, d):
    """Write the findings table in a fresh store and return it."""
    store = TableStore(spark, scratch_path(spark, "findings"))
    store.write_side("findings", quality.validation_report(_decoded_once(spark, d)), "report")
    return store.read_side("findings").drop("load_id")


# --- loads ------------------------------------------------------------------------


def crumb_batch_load(spark, d):
    """The daily breadcrumb load on top of the stored tables."""
    store = new_store(spark, d)
    result = loads.crumb_batch_load(spark, _table(spark, d, "crumb_messages"), store)
    return store.appended("breadcrumb", result.load_id)


def load_audit(spark, d):
    store = new_store(spark, d)
    return loads.crumb_batch_load(spark, _table(spark, d, "crumb_messages"), store).audit


def stop_event_load(spark, d):
    store = new_store(spark, d)
    result = loads.stop_event_load(spark, _table(spark, d, "stop_messages"), store)
    return store.appended("stop_event", result.load_id)


def enriched_trip_view(spark, d):
    """Stored and newly loaded trips enriched from stored and newly loaded stop events."""
    trips = _table(spark, d, "trip")
    events = _table(spark, d, "stop_event")
    new_trips = model.trip_insert_new(model.dedupe_trips(_cleaned(spark, d)), trips)
    new_events = model.stop_event_insert_new(_decoded_stops(spark, d), events)
    base = trips.select(*new_trips.columns).unionByName(new_trips)
    all_events = events.select(*new_events.columns).unionByName(new_events)
    return model.enrich_trips(base, all_events)


def _arrival_days(msgs: DataFrame) -> list:
    """The calendar days on which a feed's messages arrived (a short list)."""
    return [r[0] for r in msgs.select(F.to_date("arrival_ts").alias("day")).distinct()
            .orderBy("day").collect()]


def _stream_in_two_arrivals(spark, msgs: DataFrame, run) -> None:
    """Publish the feed's first half of arrival days and drain the stream; then
    publish the rest and restart the stream from its checkpoint."""
    folder = scratch_path(spark, "messages")
    checkpoint = scratch_path(spark, "stream-checkpoint")
    days = _arrival_days(msgs)
    half = (len(days) + 1) // 2
    for part in (days[:half], days[half:]):
        if part:
            stream_loads.publish_messages(msgs.where(F.to_date("arrival_ts").isin(part)), folder)
        run(folder, checkpoint)


def crumb_stream_load(spark, d):
    """The breadcrumb load as a stream over the feed, stopped and resumed once; drained."""
    store = new_store(spark, d)
    _stream_in_two_arrivals(
        spark, _table(spark, d, "crumb_messages"),
        lambda folder, ckpt: stream_loads.crumb_stream_load(spark, folder, store, ckpt))
    return stream_loads.stream_appended(store, "breadcrumb", "crumbs")


def fleet_position_stream(spark, d):
    """The latest position of each vehicle, from a stream over the feed that is stopped and resumed once; drained."""
    out = scratch_path(spark, "positions")
    _stream_in_two_arrivals(
        spark, _table(spark, d, "crumb_messages"),
        lambda folder, ckpt: positions.position_stream(stream_loads.message_stream(spark, folder), out, ckpt))
    return positions.latest_positions(spark, out)


def stop_stream_load(spark, d):
    """The stop-event load as a stream over the feed, stopped and resumed once; drained."""
    store = new_store(spark, d)
    _stream_in_two_arrivals(
        spark, _table(spark, d, "stop_messages"),
        lambda folder, ckpt: stream_loads.stop_stream_load(spark, folder, store, ckpt))
    return stream_loads.stream_appended(store, "stop_event", "stops")


# --- landed inputs ----------------------------------------------------------------


def roster_read(spark, d):
    return landed.roster_read(_table(spark, d, "roster"))


def payload_explode(spark, d):
    return landed.payload_explode(_table(spark, d, "crumb_payloads"))


def failed_vehicles(spark, d):
    return landed.failed_vehicles(_table(spark, d, "roster"), _table(spark, d, "crumb_payloads"))


def _published_crumbs(spark, d, folder: str) -> DataFrame:
    """Publish rostered payloads as messages into ``folder``; return them as written."""
    roster = _table(spark, d, "roster")
    msgs = landed.crumb_payload_publish(_table(spark, d, "crumb_payloads"), roster)
    msgs.write.parquet(folder)
    return spark.read.parquet(folder)


def crumb_payload_publish(spark, d):
    """Write the message folder, the failed-vehicle list and the message counts."""
    out = scratch_path(spark, "crumb-publish")
    published = _published_crumbs(spark, d, f"{out}/messages")
    roster = _table(spark, d, "roster")
    landed.failed_vehicles(roster, _table(spark, d, "crumb_payloads")) \
        .write.parquet(f"{out}/failed_vehicles")
    landed.message_counts(landed.roster_read(roster), published) \
        .write.parquet(f"{out}/message_counts")
    return published.select("ingest_seq", "fetch_id", "vehicle_id", "element_no", "value")


def message_counts(spark, d):
    roster = _table(spark, d, "roster")
    msgs = landed.crumb_payload_publish(_table(spark, d, "crumb_payloads"), roster)
    return landed.message_counts(landed.roster_read(roster), msgs)


def payload_batch_load(spark, d):
    """Publish landed responses as messages, then run the daily load on them."""
    out = scratch_path(spark, "payload-load")
    published = _published_crumbs(spark, d, f"{out}/messages")
    store = new_store(spark, d)
    result = loads.crumb_batch_load(spark, published.select("ingest_seq", F.col("fetched_at").alias("arrival_ts"),
                                                            "value"), store)
    return store.appended("breadcrumb", result.load_id)


def stop_html_sections(spark, d):
    return stop_pages.stop_html_sections(_table(spark, d, "stop_pages")).select(
        "page_id", "vehicle_id", "section_no", "trip_id", "table_html")


def stop_html_first_row(spark, d):
    sections = stop_pages.stop_html_sections(_table(spark, d, "stop_pages"))
    return stop_pages.stop_html_first_row(sections).select("page_id", "section_no", "trip_id", "cells")


def _published_stops(spark, d, folder: str) -> DataFrame:
    msgs = stop_pages.stop_page_publish(_table(spark, d, "stop_pages"), _table(spark, d, "roster"))
    msgs.write.parquet(folder)
    return spark.read.parquet(folder)


def stop_page_publish(spark, d):
    """Write the message folder, the page-failure warnings and the message counts."""
    out = scratch_path(spark, "stop-publish")
    published = _published_stops(spark, d, f"{out}/messages")
    roster = _table(spark, d, "roster")
    stop_pages.stop_page_failures(_table(spark, d, "stop_pages"), roster) \
        .write.parquet(f"{out}/page_failures")
    per_vehicle = published.join(_table(spark, d, "stop_pages").select("page_id", "vehicle_id"),
                                 on="page_id", how="inner")
    landed.message_counts(landed.roster_read(roster), per_vehicle) \
        .write.parquet(f"{out}/message_counts")
    return published.select("ingest_seq", "page_id", "section_no", "trip_id", "value")


def stop_page_load(spark, d):
    """Publish each trip table's first row as a message, then run the stop-event load."""
    out = scratch_path(spark, "stop-page-load")
    published = _published_stops(spark, d, f"{out}/messages")
    store = new_store(spark, d)
    result = loads.stop_event_load(spark, published.select("ingest_seq", F.col("fetched_at").alias("arrival_ts"),
                                                           "value"), store)
    return store.appended("stop_event", result.load_id)


def stop_page_failures(spark, d):
    return stop_pages.stop_page_failures(_table(spark, d, "stop_pages"), _table(spark, d, "roster"))


def _loaded_visits(spark, d) -> DataFrame:
    """Write the stop visits of the landed pages, and the refused rows with their page beside them; return the visits."""
    out = scratch_path(spark, "stop-visits")
    rows = staged(stop_visits.stop_rows(_table(spark, d, "stop_pages"), _table(spark, d, "roster")), "stop-rows")
    rows.where("NOT accepted").select("page_id", "fetched_at", "vehicle_id", "section_no", "trip_id", "stop_no", "row_html") \
        .write.parquet(f"{out}/refused_rows")
    stop_visits.stop_visits(rows).write.parquet(f"{out}/stop_visit")
    return spark.read.schema(stop_visits.VISIT_SCHEMA).parquet(f"{out}/stop_visit")


def stop_visit_load(spark, d):
    return _loaded_visits(spark, d)


def stop_visit_positions(spark, d):
    return stop_reports.nearest_positions(_loaded_visits(spark, d), _decoded(spark, d))


def route_service_report(spark, d):
    return stop_reports.route_service_report(_loaded_visits(spark, d))


def stop_running_times(spark, d):
    return stop_reports.stop_running_times(_loaded_visits(spark, d))


def stop_event_history(spark, d):
    """Write the history table and return it."""
    return staged(history.stop_event_history(_table(spark, d, "stop_messages"), _table(spark, d, "stop_event")), "stop-history")


def stop_decode(spark, d):
    """Decoded stop events; the refused messages are written as a side output."""
    msgs = _table(spark, d, "stop_messages")
    store = TableStore(spark, scratch_path(spark, "stop-decode"))
    store.write_side("stop_rejects", messages.stop_refused(msgs), "decode")
    return messages.stop_decode(msgs)


# --- exports ------------------------------------------------------------------------


def tsv_export(spark, d):
    out = scratch_path(spark, "tsv-export")
    return exports.tsv_export(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"),
                              out_path=f"{out}/weekday_rush_hour.tsv")


def export_all_layers(spark, d):
    return exports.export_all_layers(spark, _table(spark, d, "breadcrumb"), _table(spark, d, "trip"),
                                     scratch_path(spark, "layers"))


def styled_layer_export(spark, d):
    return exports.styled_layer_export(_table(spark, d, "breadcrumb"), _table(spark, d, "trip"), scratch_path(spark, "styled-layers"))


def daily_refresh(spark, d):
    """Both daily loads and the layers drawn after them: the points of every layer."""
    layers = refresh.daily_refresh(spark, new_store(spark, d), _table(spark, d, "crumb_payloads"), _table(spark, d, "stop_pages"),
                                   _table(spark, d, "roster"), scratch_path(spark, "daily-refresh"))
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("layer"), *BREADCRUMB_COLUMNS)
                                          for name, rows in layers.items()])


def split_layers(spark, d):
    return exports.split_layers(spark, _table(spark, d, "breadcrumb"), scratch_path(spark, "weather-layers"))


def tsv_points_read(spark, d):
    return tsv.tsv_points_read(_table(spark, d, "tsv_lines"))


def headerless_points_read(spark, d):
    return tsv.headerless_points_read(_table(spark, d, "tsv_lines"))


def geojson_features(spark, d):
    return export_sink.geojson_features(tsv.tsv_points_read(_table(spark, d, "tsv_lines")))


def geojson_collection(spark, d):
    """One document per point file; the documents are written as a folder per file."""
    lines = _table(spark, d, "tsv_lines")
    docs = export_sink.geojson_collection(export_sink.geojson_features(tsv.tsv_points_read(lines)), lines)
    out = scratch_path(spark, "collections")
    docs.write.parquet(out)
    written = spark.read.parquet(out)
    written.select("file_name", "document").write.partitionBy("file_name").text(out + "-docs")
    return written


def tsv_to_geojson(spark, d):
    return exports.tsv_to_geojson(_table(spark, d, "tsv_lines"), scratch_path(spark, "tsv-geojson"))


def jdbc_load(spark, d):
    """Bulk-load the load's new rows into an embedded database holding the stored tables."""
    target = JdbcTarget.embedded_derby(scratch_path(spark, "derby"))
    for name in ("trip", "breadcrumb", "stop_event"):
        target.create(_table(spark, d, name), name)
    cleaned = _cleaned(spark, d)
    return jdbc_bulk_load(spark, target, model.dedupe_trips(cleaned), model.dedupe_breadcrumbs(cleaned)
                          .drop("ingest_seq"), model.first_stop_events(_decoded_stops(spark, d)))


def idle_gap_batches(spark, d):
    return sessions_of(_decoded_once(spark, d))

