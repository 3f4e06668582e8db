"""Export jobs: the seven analyses as TSV files and GeoJSON layers, and point files to GeoJSON.

Each layer is computed once and kept on reliable storage, then written as a
TSV folder and a GeoJSON folder (see :mod:`fleetcrumbs.sinks.export`).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.functions.styles import STYLE_PROPERTIES, layer_style, truncated_speed
from fleetcrumbs.operators.filters import DEFAULT_WEATHER
from fleetcrumbs.operators.ordered import with_row_number
from fleetcrumbs.plans.analyses import LAYERS, Layer
from fleetcrumbs.session import run_together, staged
from fleetcrumbs.sinks.export import (collection_lines, geojson_collection,
                                      geojson_features, makes_feature, tsv_lines,
                                      write_lines)
from fleetcrumbs.sources.tsv import tsv_points_read


# Lines per numbering block when features of one file are counted.
FEATURE_BLOCK_LINES = 1 << 16


def layer_tsv_lines(layer: Layer, breadcrumb: DataFrame, trip: DataFrame, **params) -> DataFrame:
    """The lines of the layer's TSV file, rows in the analysis's order."""
    rows = layer.rows(breadcrumb, trip, **params)
    return tsv_lines(rows, layer.columns, layer.export_order)


def tsv_export(breadcrumb: DataFrame, trip: DataFrame, out_path: str | None = None,
               layer: str = "weekday_rush_hour", **params) -> DataFrame:
    """Lines ``(line_no, line)`` of one analysis as a TSV file; written when ``out_path`` is given."""
    lines = layer_tsv_lines(LAYERS[layer], breadcrumb, trip, **params)
    if out_path:
        lines = staged(lines, "tsv-lines")
        write_lines(lines, out_path)
    return lines


def write_layers(breadcrumb: DataFrame, trip: DataFrame, out_dir: str, styled: bool = False) -> dict[str, DataFrame]:
    """Write every analysis as a ``<layer>.geojson`` folder under ``out_dir``; return the rows of each.

    Plain layers are written as ``<layer>.tsv`` as well; ``styled`` ones carry the colours and radius of
    :func:`fleetcrumbs.functions.styles.layer_style`.  An empty result still writes its files.
    """
    def write(name: str, layer: Layer) -> DataFrame:
        style = layer_style(name) if styled else {}
        rows = staged(layer.rows(breadcrumb, trip).withColumns(style), f"layer-{name}")
        if not styled:
            write_lines(tsv_lines(rows, layer.columns, layer.export_order), f"{out_dir}/{name}.tsv")
        write_lines(collection_lines(rows, layer.export_order, [*layer.columns, *style]), f"{out_dir}/{name}.geojson")
        return rows

    # The layers are independent, so they are written by concurrent jobs.
    rows = run_together(*[(lambda n=name, l=layer: write(n, l)) for name, layer in LAYERS.items()])
    return dict(zip(LAYERS, rows))


def export_all_layers(spark: SparkSession, breadcrumb: DataFrame, trip: DataFrame,
                      out_dir: str) -> DataFrame:
    """Write every analysis as a TSV file and a GeoJSON layer.

    Returns one row per layer with its row count and feature count.
    """
    return reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("layer"), F.count("*").alias("n_rows"), F.count_if(makes_feature()).alias("n_features"))
        for name, rows in write_layers(breadcrumb, trip, out_dir).items()])


def styled_layer_export(breadcrumb: DataFrame, trip: DataFrame, out_dir: str) -> DataFrame:
    """Write every analysis as a GeoJSON layer that is ready to draw; return its features with their styles."""
    layers = write_layers(breadcrumb, trip, out_dir, styled=True)
    return reduce(DataFrame.unionByName, [
        rows.where(makes_feature()).select(
            F.lit(name).alias("layer"), F.round("longitude", 6).alias("longitude"), F.round("latitude", 6).alias("latitude"),
            truncated_speed(F.col("speed")).alias("speed"), *STYLE_PROPERTIES)
        for name, rows in layers.items()])


def split_layers(spark: SparkSession, breadcrumb: DataFrame, out_dir: str | None = None,
                 labels: Mapping | None = None) -> DataFrame:
    """The weather comparison as one layer per weather label, with feature counts.

    Layers are written as ``weather=<label>`` folders of one document each
    when ``out_dir`` is given; rows without a label belong to no layer.
    """
    layer = LAYERS["weather_comparison"]
    labels = DEFAULT_WEATHER if labels is None else labels
    rows = layer.rows(breadcrumb, None, labels=labels).where(F.col("weather").isNotNull())
    if out_dir:
        rows = staged(rows, "weather-layer")
        for label in dict.fromkeys(labels.values()):
            one = rows.where(F.col("weather") == F.lit(label))
            write_lines(collection_lines(one, layer.export_order, layer.columns),
                        f"{out_dir}/weather={label}")
    return (rows.groupBy("weather")
            .agg(F.count_if(makes_feature()).cast("bigint").alias("n_features")))


def tsv_to_geojson(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Features of every exported point file, numbered per file in line order.

    With ``out_dir``, each file's FeatureCollection is written to
    ``<out_dir>/file_name=<name>``; files without a point get an empty one.
    """
    feats = geojson_features(tsv_points_read(lines))
    numbered = with_row_number(
        feats.withColumn("__block", F.floor(F.col("line_no") / F.lit(FEATURE_BLOCK_LINES))),
        piece=["__block"], order=["line_no"], out="feature_no", start=0, group=["file_name"])
    if out_dir:
        docs = geojson_collection(feats, lines)
        docs.select("file_name", "document").write.partitionBy("file_name").text(out_dir)
    return numbered.select("file_name", F.col("feature_no").cast("int"), "longitude", "latitude",
                           "speed", "properties")
