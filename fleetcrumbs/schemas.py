"""Declared schemas of the decoded messages and of the three stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A breadcrumb message as the feed writes it.  Integer fields must be JSON
# integers, OPD_DATE a JSON string, the rest JSON numbers; other keys are ignored.
CRUMB_JSON_SCHEMA = T.StructType([
    T.StructField("EVENT_NO_TRIP", T.LongType()),
    T.StructField("VEHICLE_ID", T.LongType()),
    T.StructField("OPD_DATE", T.StringType()),
    T.StructField("ACT_TIME", T.LongType()),
    T.StructField("METERS", T.DoubleType()),
    T.StructField("GPS_LATITUDE", T.DoubleType()),
    T.StructField("GPS_LONGITUDE", T.DoubleType()),
    T.StructField("GPS_HDOP", T.DoubleType()),
])

CRUMB_FIELDS = [f.name for f in CRUMB_JSON_SCHEMA.fields]

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("service_key", T.StringType()),
    T.StructField("direction", T.StringType()),
])

BREADCRUMB_SCHEMA = T.StructType([
    T.StructField("tstamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("trip_id", T.LongType()),
])

STOP_EVENT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vehicle_number", T.LongType()),
    T.StructField("route_number", T.LongType()),
    T.StructField("service_key", T.StringType()),
    T.StructField("direction", T.IntegerType()),
])

TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()
BREADCRUMB_COLUMNS = BREADCRUMB_SCHEMA.fieldNames()
STOP_EVENT_COLUMNS = STOP_EVENT_SCHEMA.fieldNames()

# A message on either feed: a unique delivery number, the receive time, the text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
