"""TSV files and GeoJSON map layers, written by Spark without collecting rows.

A TSV file or GeoJSON document is written as the text lines of one ordered
DataFrame: header (or document opening) first, then one line per row in the
result's order, then (for GeoJSON) the closing line.  The lines are numbered
piece-wise (see :func:`fleetcrumbs.operators.ordered.with_row_number`) and
range-partitioned by that number, so the part files of the output folder,
read in name order, form the document.  No task holds more than one range.
"""

from __future__ import annotations

import glob
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcrumbs.functions.styles import STYLE_PROPERTIES, is_finite, truncated_speed
from fleetcrumbs.operators.derive import event_second
from fleetcrumbs.operators.ordered import coarse_range, with_row_number

TSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEATURE_PROPERTIES = ("tstamp", "trip_id", "direction", "service_key", "weather")
COLLECTION_OPEN = '{"type": "FeatureCollection", "features": ['
COLLECTION_CLOSE = "]}"


def tsv_field(c: Column, dtype: T.DataType) -> Column:
    """One value as TSV text: empty for null, quoted when it holds a tab, quote or line break."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, TSV_TIMESTAMP_FORMAT)
    elif isinstance(dtype, T.StringType):
        needs = c.rlike('[\t"\r\n]')
        text = F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def tsv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("\t", *[tsv_field(F.col(c), types[c]) for c in columns])


def order_pieces(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list[str], list[Column]]:
    """Numbering pieces that follow ``order``: its leading key, with time cut into hours.

    Also returns the coarse ranges of those pieces: days of hours, or ranges of
    an integral leading key (none for other keys).
    ``order`` must start with ``tstamp`` or with a non-null key column.
    """
    if not order:
        raise ValueError("an order is needed to number rows")
    hour = F.coalesce(F.floor(event_second(F.col("tstamp")) / 3600), F.lit(-1))
    if order[0] == "tstamp":
        return df.withColumn("__hour", hour), ["__hour"], [coarse_range("__hour", 24)]
    integral = isinstance(df.schema[order[0]].dataType, T.IntegralType)
    key_range = [coarse_range(order[0])] if integral else []
    if len(order) > 1 and order[1] == "tstamp":
        return df.withColumn("__hour", hour), [order[0], "__hour"], key_range
    return df, [order[0]], key_range


def tsv_lines(rows: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The lines of the TSV file of ``rows``: ``line_no`` 1 is the header, then rows in ``order``."""
    spark = rows.sparkSession
    prepared, pieces, coarse = order_pieces(rows.withColumn("__line", tsv_line(rows, columns)), order)
    numbered = with_row_number(prepared, piece=pieces, order=list(order), out="line_no", start=2,
                               coarse=coarse)
    header = spark.createDataFrame([(1, "\t".join(columns))], "line_no bigint, line string")
    return header.unionByName(numbered.select("line_no", F.col("__line").alias("line")))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` as a text folder whose part files, in name order, are the file."""
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no") \
        .select("line").write.text(path)


def read_document(path: str) -> str:
    """Concatenate a written text folder's part files in name order (a local-file helper)."""
    local = path.removeprefix("file:")
    parts = sorted(glob.glob(os.path.join(local, "part-*")))
    text = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            text.append(fh.read())
    return "".join(text)


def feature_json(points: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A GeoJSON Point feature: ``[longitude, latitude]`` to six decimals, truncated speed,
    and the string and style properties among ``columns`` (absent and null ones are omitted)."""
    cols = set(points.columns if columns is None else columns)
    props = [truncated_speed(F.col("speed")).alias("speed")]
    for name in FEATURE_PROPERTIES:
        if name in cols:
            dtype = points.schema[name].dataType
            props.append(tsv_text(F.col(name), dtype).alias(name))
    props += [F.col(name) for name in STYLE_PROPERTIES if name in cols]
    geometry = F.struct(F.lit("Point").alias("type"),
                        F.array(F.round("longitude", 6), F.round("latitude", 6)).alias("coordinates"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                              F.struct(*props).alias("properties")))


def tsv_text(c: Column, dtype: T.DataType) -> Column:
    """A value as the string a TSV reader would give back (unquoted)."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, TSV_TIMESTAMP_FORMAT)
    return c.cast("string")


def makes_feature() -> Column:
    return is_finite(F.col("latitude")) & is_finite(F.col("longitude")) & is_finite(F.col("speed"))


def collection_lines(points: DataFrame, order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The lines of a FeatureCollection document of ``points``, in ``order``.

    Properties come from ``columns`` (all columns of ``points`` by default).
    """
    spark = points.sparkSession
    feats = points.where(makes_feature()).withColumn("__feature", feature_json(points, columns))
    prepared, pieces, coarse = order_pieces(feats, order)
    numbered = with_row_number(prepared, piece=pieces, order=list(order), out="__n", start=1, coarse=coarse)
    body = numbered.select((F.col("__n") + 1).alias("line_no"),
                           F.concat(F.when(F.col("__n") > 1, F.lit(",")).otherwise(F.lit("")),
                                    F.col("__feature")).alias("line"))
    edges = spark.createDataFrame([(1, COLLECTION_OPEN), ((1 << 62), COLLECTION_CLOSE)],
                                  "line_no bigint, line string")
    return edges.unionByName(body)


def geojson_features(points: DataFrame) -> DataFrame:
    """Feature columns of TSV points: coordinates, truncated speed, properties JSON."""
    cols = set(points.columns)
    props = [truncated_speed(F.col("speed")).alias("speed")]
    for name in FEATURE_PROPERTIES:
        if name in cols:
            props.append(F.col(name).cast("string").alias(name))
    return points.where(makes_feature()).select(
        "file_name", "line_no",
        F.round("longitude", 6).alias("longitude"),
        F.round("latitude", 6).alias("latitude"),
        truncated_speed(F.col("speed")).alias("speed"),
        F.to_json(F.struct(*props)).alias("properties"))


def feature_text() -> Column:
    """A feature's JSON text from ``longitude, latitude`` and its ``properties`` JSON."""
    geometry = F.to_json(F.struct(F.lit("Point").alias("type"),
                                  F.array("longitude", "latitude").alias("coordinates")))
    return F.concat(F.lit('{"type": "Feature", "geometry": '), geometry,
                    F.lit(', "properties": '), F.col("properties"), F.lit("}"))


def geojson_collection(features: DataFrame, files: DataFrame) -> DataFrame:
    """One FeatureCollection document per file, features in ``line_no`` order.

    Files are the point files of an export, each a bounded document; files
    with no feature get an empty collection.
    """
    per_file = (features.groupBy("file_name")
                .agg(F.array_sort(F.collect_list(F.struct("line_no", feature_text().alias("f"))))
                     .alias("__fs"), F.count(F.lit(1)).alias("__n")))
    j = files.select("file_name").distinct().join(per_file, on="file_name", how="left")
    body = F.coalesce(F.array_join(F.transform("__fs", lambda x: x["f"]), ", "), F.lit(""))
    doc = F.concat(F.lit(COLLECTION_OPEN), body, F.lit(COLLECTION_CLOSE))
    return j.select("file_name", F.coalesce("__n", F.lit(0)).cast("bigint").alias("n_features"),
                    doc.alias("document"))
