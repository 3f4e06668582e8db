"""The whole daily run over one store: both loads, then the map layers over the updated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.plans import exports, loads
from fleetcrumbs.session import run_together, staged
from fleetcrumbs.sinks.store import TableStore
from fleetcrumbs.sources import landed, stop_pages


def _published(messages: DataFrame, path: str) -> DataFrame:
    messages.write.parquet(path)
    return messages.sparkSession.read.schema(messages.schema).parquet(path) \
        .select("ingest_seq", F.col("fetched_at").alias("arrival_ts"), "value")


def daily_refresh(spark: SparkSession, store: TableStore, payloads: DataFrame, pages: DataFrame, roster: DataFrame,
                  out_dir: str) -> dict[str, DataFrame]:
    """Load landed responses and pages, enrich the trips and draw every layer; return the points of each layer.

    The store gets the new rows, the findings and the rejects.  ``out_dir`` gets the messages, the failed vehicles and
    pages, and the layers.  A repeated run appends nothing and draws the same layers.
    """
    crumbs, stops, *_ = run_together(
        lambda: _published(landed.crumb_payload_publish(payloads, roster), f"{out_dir}/crumb_messages"),
        lambda: _published(stop_pages.stop_page_publish(pages, roster), f"{out_dir}/stop_messages"),
        lambda: landed.failed_vehicles(roster, payloads).write.parquet(f"{out_dir}/failed_vehicles"),
        lambda: stop_pages.stop_page_failures(pages, roster).write.parquet(f"{out_dir}/page_failures"))
    loads.crumb_batch_load(spark, crumbs, store)
    loads.stop_event_load(spark, stops, store)
    trips = staged(loads.enriched_trip_view(store), "enriched-trips")
    return exports.write_layers(store.read_points(), trips, f"{out_dir}/layers")
