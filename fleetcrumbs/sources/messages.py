"""Decoding the two message feeds into typed rows, with refused messages kept aside.

Both decoders are single narrow projections (a JSON parse, ``split``,
``regexp``), so they fuse into the scan's whole-stage code and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcrumbs.functions.once import with_computed
from fleetcrumbs.functions.strict_json import is_one_value, member, wrapped_json
from fleetcrumbs.schemas import CRUMB_FIELDS, CRUMB_JSON_SCHEMA

# The JSON types, as Spark names them, that each kind of field may have.
_INTEGER = ("BIGINT",)
_NUMBER = r"^(BIGINT|DECIMAL.*|DOUBLE)$"


def _has_type(value: Column, kind: T.DataType) -> Column:
    """Whether a member is absent, null or of its declared type."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        fits = found == "STRING"
    elif isinstance(kind, T.LongType):
        fits = found.isin(*_INTEGER)
    else:
        fits = found.rlike(_NUMBER)
    return value.isNull() | (found == "VOID") | fits


def with_crumb_decoding(messages: DataFrame) -> DataFrame:
    """Messages plus their decoded fields and a ``decoded`` flag.

    A message decodes when it is exactly one JSON object whose known keys are
    absent, null or of their declared type: an integer written as ``123.0``,
    a quoted number, an array, invalid or empty text all fail.  Keys are
    case-sensitive and unknown keys are ignored; of a repeated key the last
    value counts.
    """
    parsed = messages.select("ingest_seq", "arrival_ts", "value", wrapped_json(F.col("value")).alias("__j"))
    j = F.col("__j")
    decoded = F.btrim("value", F.lit(" \t\r\n")).startswith("{") & is_one_value(j)
    for field in CRUMB_JSON_SCHEMA.fields:
        decoded = decoded & _has_type(member(j, field.name), field.dataType)
    fields = {f.name: member(j, f.name, f.dataType.simpleString()) for f in CRUMB_JSON_SCHEMA.fields}
    return with_computed(parsed, decoded=F.coalesce(decoded, F.lit(False)), **fields).drop("__j")


def decoding_to_keep(messages: DataFrame) -> DataFrame:
    """``with_crumb_decoding`` for writing once: text kept only where decoding failed.

    Readers filter the written copy on ``decoded``.
    """
    return with_crumb_decoding(messages).withColumn(
        "value", F.when(~F.col("decoded"), F.col("value")))


def breadcrumb_decode(messages: DataFrame) -> DataFrame:
    """Typed readings of the messages that decode; one row per message."""
    return (with_crumb_decoding(messages)
            .where("decoded")
            .select("ingest_seq", "arrival_ts", *CRUMB_FIELDS))


def breadcrumb_undecodable(messages: DataFrame) -> DataFrame:
    """The messages that do not decode, with their text unchanged."""
    return (with_crumb_decoding(messages)
            .where(~F.col("decoded"))
            .select("ingest_seq", "value"))


# --- stop events --------------------------------------------------------

_INTEGER_TEXT = r"^-?[0-9]+$"
_MIN_STOP_FIELDS = 7


def with_stop_decoding(messages: DataFrame) -> DataFrame:
    """Stop messages split into fields by position, with an ``accepted`` flag.

    One trailing line ending is removed, the text is split on tabs, and the
    fields are taken as: last = trip id, 1st = vehicle, 4th = route,
    5th = direction, 6th = service key.  A row needs seven fields, and the
    four numeric fields must be an optional ``-`` followed by digits.
    """
    text = F.regexp_replace(F.col("value"), r"(\r\n|\n|\r)\z", "")
    fields = F.split(text, "\t", -1)
    n = F.size(fields)

    def field(pos: int) -> Column:
        return F.try_element_at(fields, F.lit(pos))

    raw = {
        "trip_id": field(-1),
        "vehicle_number": field(1),
        "route_number": field(4),
        "direction": field(5),
    }
    typed = {
        "trip_id": raw["trip_id"].try_cast("bigint"),
        "vehicle_number": raw["vehicle_number"].try_cast("bigint"),
        "route_number": raw["route_number"].try_cast("bigint"),
        "direction": raw["direction"].try_cast("int"),
    }
    accepted = F.lit(True)
    for name, col in raw.items():
        accepted = accepted & col.rlike(_INTEGER_TEXT) & typed[name].isNotNull()
    accepted = F.coalesce((n >= _MIN_STOP_FIELDS) & accepted, F.lit(False))
    return messages.select(
        *[c for c in ("ingest_seq", "arrival_ts", "value") if c in messages.columns],
        accepted.alias("accepted"),
        typed["trip_id"].alias("trip_id"),
        typed["vehicle_number"].alias("vehicle_number"),
        typed["route_number"].alias("route_number"),
        field(6).alias("service_key"),
        typed["direction"].alias("direction"),
    )


def stop_decode(messages: DataFrame) -> DataFrame:
    """Typed stop events of the accepted messages; repeated deliveries stay."""
    return (with_stop_decoding(messages)
            .where("accepted")
            .select("ingest_seq", "trip_id", "vehicle_number", "route_number",
                    "service_key", "direction"))


def stop_refused(messages: DataFrame) -> DataFrame:
    """Side output of ``stop_decode``: refused messages with their text."""
    return (with_stop_decoding(messages)
            .where(~F.col("accepted"))
            .select("ingest_seq", "value"))


# --- reference SQL (DuckDB) ---------------------------------------------------
# Decoded readings: one JSON object whose known keys have the declared JSON types.

def _json_type_ok(key: str, types: str) -> str:
    return (f"coalesce(CASE WHEN json_valid(value) THEN json_type(value, '$.{key}') END "
            f"IN ({types}, 'NULL'), TRUE)")


_INT_TYPES = "'BIGINT', 'UBIGINT'"
_NUM_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"

CRUMB_DECODABLE_SQL = " AND ".join(
    ["json_valid(value)", "CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'"]
    + [_json_type_ok(k, _INT_TYPES) for k in ("EVENT_NO_TRIP", "VEHICLE_ID", "ACT_TIME")]
    + [_json_type_ok("OPD_DATE", "'VARCHAR'")]
    + [_json_type_ok(k, _NUM_TYPES) for k in ("METERS", "GPS_LATITUDE", "GPS_LONGITUDE", "GPS_HDOP")])

DECODED_READINGS_SQL = f"""
SELECT ingest_seq, arrival_ts,
       CAST(json_extract(value, '$.EVENT_NO_TRIP') AS BIGINT) AS EVENT_NO_TRIP,
       CAST(json_extract(value, '$.VEHICLE_ID') AS BIGINT) AS VEHICLE_ID,
       json_extract_string(value, '$.OPD_DATE') AS OPD_DATE,
       CAST(json_extract(value, '$.ACT_TIME') AS BIGINT) AS ACT_TIME,
       CAST(json_extract(value, '$.METERS') AS DOUBLE) AS METERS,
       CAST(json_extract(value, '$.GPS_LATITUDE') AS DOUBLE) AS GPS_LATITUDE,
       CAST(json_extract(value, '$.GPS_LONGITUDE') AS DOUBLE) AS GPS_LONGITUDE,
       CAST(json_extract(value, '$.GPS_HDOP') AS DOUBLE) AS GPS_HDOP
FROM (SELECT * FROM crumb_messages WHERE coalesce({CRUMB_DECODABLE_SQL}, FALSE))
"""

UNDECODABLE_MESSAGES_SQL = f"""
SELECT ingest_seq, value FROM crumb_messages WHERE NOT coalesce({CRUMB_DECODABLE_SQL}, FALSE)
"""

# Stop messages split by position: the accepted rows.
STOP_FIELDS_SQL = r"""
SELECT ingest_seq, value, f, len(f) AS n,
       f[-1] AS t_trip, f[1] AS t_vehicle, f[4] AS t_route, f[5] AS t_dir, f[6] AS service_key
FROM (SELECT ingest_seq, value,
             string_split(regexp_replace(value, '(\r\n|\n|\r)$', ''), chr(9)) AS f
      FROM stop_messages)
"""

STOP_DECODED_SQL = f"""
SELECT ingest_seq, TRY_CAST(t_trip AS BIGINT) AS trip_id, TRY_CAST(t_vehicle AS BIGINT) AS vehicle_number,
       TRY_CAST(t_route AS BIGINT) AS route_number, service_key, TRY_CAST(t_dir AS INTEGER) AS direction
FROM ({STOP_FIELDS_SQL})
WHERE n >= 7
  AND regexp_full_match(t_trip, '-?[0-9]+') AND regexp_full_match(t_vehicle, '-?[0-9]+')
  AND regexp_full_match(t_route, '-?[0-9]+') AND regexp_full_match(t_dir, '-?[0-9]+')
  AND TRY_CAST(t_trip AS BIGINT) IS NOT NULL AND TRY_CAST(t_vehicle AS BIGINT) IS NOT NULL
  AND TRY_CAST(t_route AS BIGINT) IS NOT NULL AND TRY_CAST(t_dir AS INTEGER) IS NOT NULL
"""
