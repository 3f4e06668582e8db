"""Where each vehicle was last seen, kept current from the message stream.

The state of the stream is one reading per vehicle: the latest by its own timestamp, never by its arrival.
A maximum does not depend on the order or the batches in which readings come, so late messages never move a vehicle back, and
a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.functions.timecols import event_timestamp, operating_date
from fleetcrumbs.operators.quality import ACT_TIME_MAX, ACT_TIME_MIN, zero_gps
from fleetcrumbs.sources.messages import breadcrumb_decode

_LAST = ("tstamp", "ingest_seq", "latitude", "longitude", "trip_id")
POSITION_SCHEMA = ("vehicle_id bigint, tstamp timestamp_ntz, ingest_seq bigint, latitude double, longitude double, "
                   "trip_id bigint")


def last_positions(messages: DataFrame) -> DataFrame:
    """The latest reading of each vehicle with a usable time and position, of a stream or a table of messages.

    Of readings at one time, that with the highest ``ingest_seq`` counts.  A missing operating date is not filled in.
    """
    day = operating_date(F.col("OPD_DATE"))
    readings = breadcrumb_decode(messages).where(
        F.col("VEHICLE_ID").isNotNull() & F.col("ACT_TIME").between(ACT_TIME_MIN, ACT_TIME_MAX)
        & F.col("GPS_LATITUDE").isNotNull() & F.col("GPS_LONGITUDE").isNotNull() & ~zero_gps())
    placed = readings.select(
        F.col("VEHICLE_ID").alias("vehicle_id"), event_timestamp(day, F.col("ACT_TIME")).alias("tstamp"), "ingest_seq",
        F.col("GPS_LATITUDE").alias("latitude"), F.col("GPS_LONGITUDE").alias("longitude"),
        F.col("EVENT_NO_TRIP").alias("trip_id")).where("tstamp IS NOT NULL")
    return placed.groupBy("vehicle_id").agg(F.max(F.struct(*_LAST)).alias("last")).select("vehicle_id", "last.*")


def position_stream(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                    name: str = "positions"):
    """Append every vehicle that moved in a micro-batch to the position log in ``folder``; returns the query.

    With ``available_now`` the stream drains what is there and stops; the same checkpoint resumes it.
    """
    def keep(moved: DataFrame, _: int) -> None:
        moved.write.mode("append").parquet(folder)

    writer = (last_positions(messages).writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(keep))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The position table: the latest entry of each vehicle in the position log."""
    log = spark.read.schema(POSITION_SCHEMA).parquet(folder)
    return (log.groupBy("vehicle_id").agg(F.max(F.struct(*_LAST)).alias("last"))
            .select("vehicle_id", "last.tstamp", "last.latitude", "last.longitude", "last.trip_id"))
