"""fleetcrumbs: bus-fleet GPS telemetry on Spark.

Breadcrumb and stop-event feeds are decoded, validated, enriched with
timestamps, speeds and service days, deduplicated into append-only
``trip``, ``breadcrumb`` and ``stop_event`` tables, queried by route,
clock window, date and area, and exported as TSV files and GeoJSON map
layers.  Every step is a DataFrame transformation, so the same code runs
as a daily batch or inside a Structured Streaming ``foreachBatch``.
"""

__version__ = "0.1.0"
