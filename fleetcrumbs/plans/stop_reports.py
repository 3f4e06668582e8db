"""What the stop visits tell: where each took place, and how a route ran on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcrumbs.operators.ordered import in_ranges, with_running


def nearest_positions(visits: DataFrame, readings: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each stop visit with the position its trip reported nearest in time to the arrival.

    ``gap_s`` is the reading's time minus the arrival; of two equally near readings the earlier counts, and of
    readings at one second the first delivered.  Visits and readings are sorted together by trip and time, and
    two running values carry the last reading before and the first one after each visit: no visit is paired with all
    readings of its trip, and a long trip spreads over several ranges of rows.
    """
    usable = readings.where("ACT_TIME IS NOT NULL AND GPS_LATITUDE IS NOT NULL AND GPS_LONGITUDE IS NOT NULL "
                            "AND NOT (GPS_LATITUDE = 0 AND GPS_LONGITUDE = 0)")
    points = (usable.join(visits.select(F.col("trip_id").alias("EVENT_NO_TRIP")).distinct(), "EVENT_NO_TRIP", "left_semi")
              .groupBy(F.col("EVENT_NO_TRIP").alias("trip_id"), F.col("ACT_TIME").alias("at"))
              .agg(F.min_by(F.struct(F.col("ACT_TIME").alias("at"), F.col("GPS_LATITUDE").alias("latitude"),
                                     F.col("GPS_LONGITUDE").alias("longitude")), "ingest_seq").alias("point"))
              .withColumn("stop_no", F.lit(-1)))
    arrivals = visits.select("trip_id", F.col("arrive_time").alias("at"), "stop_no", "location_id")
    both = in_ranges(points.unionByName(arrivals, allowMissingColumns=True), ["trip_id", "at", "stop_no"], ranges)
    timeline = both.select("*", (-F.col("at")).alias("back_at"), (-F.col("stop_no")).alias("back_no"),
                           (-F.col("range_no")).alias("back_range"))
    before = with_running(timeline, group=["trip_id"], piece=["range_no"], order=["at", "stop_no"],
                          values={"before": F.col("point")}, aggregate=F.max, merge=F.greatest)
    around = with_running(before, group=["trip_id"], piece=["back_range"], order=["back_at", "back_no"],
                          values={"after": F.col("point")}, aggregate=F.min, merge=F.least)
    since, until = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    nearest = F.when(F.col("after").isNull() | (since <= until), F.col("before")).otherwise(F.col("after"))
    return (around.where("stop_no >= 0").withColumn("point", nearest)
            .select("trip_id", "stop_no", "location_id", F.col("at").alias("arrive_time"), "point.latitude", "point.longitude",
                    (F.col("point.at") - F.col("at")).alias("gap_s")))


def _with_enough(counted: DataFrame, group: list[str], value: str) -> DataFrame:
    """Mark the values that at least nine tenths of their group's ``n`` rows do not exceed."""
    whole = Window.partitionBy(*group)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select("*", (F.sum("n").over(upto) * 10 >= F.sum("n").over(whole) * 9).alias("enough"))


def route_service_report(visits: DataFrame) -> DataFrame:
    """Trips, passengers, crowding and punctuality per service date, route and direction.

    ``p90_delay_s`` is the least delay that nine tenths of the visits do not exceed.  It is exact: visits are first counted per delay,
    so a group is summed over at most as many rows as a day has seconds.
    """
    group = ["service_date", "route_number", "direction"]
    delay = F.try_subtract("arrive_time", "stop_time").alias("delay")
    counted = visits.groupBy(*group, delay).agg(
        F.count("*").alias("n"), F.sum("ons").alias("ons"), F.sum("offs").alias("offs"), F.max("estimated_load").alias("max_load"))
    report = _with_enough(counted, group, "delay").groupBy(*group).agg(
        F.sum("n").alias("n_visits"), F.sum("ons").alias("ons"), F.sum("offs").alias("offs"), F.max("max_load").alias("max_load"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n")).alias("mean_delay_s"),
        F.min(F.when(F.col("enough"), F.col("delay"))).alias("p90_delay_s"))
    trips = visits.groupBy(*[F.col(c).alias(f"of_{c}") for c in group]).agg(F.count_distinct("trip_id").alias("n_trips"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    return report.join(trips, same).select(*group, "n_trips", "n_visits", "ons", "offs", "max_load", "mean_delay_s", "p90_delay_s")


def stop_running_times(visits: DataFrame) -> DataFrame:
    """Actual and planned seconds between neighbouring stops, by route, direction, kind of day, hour and pair of stops.

    A run needs both stops: one missing between two visits leaves none across it.  Visits meet on trip and stop number together,
    so a long trip spreads over the cluster.  ``p90_s`` is exact, as in :func:`route_service_report`.
    """
    arrivals = visits.select("trip_id", (F.col("stop_no") - 1).alias("stop_no"), F.col("location_id").alias("to_location"),
                             F.col("arrive_time").alias("arrived"), F.col("stop_time").alias("planned_arrival"))
    group = ["route_number", "direction", "service_key", "hour", "from_location", "to_location"]
    runs = visits.join(arrivals, ["trip_id", "stop_no"]).select(
        "route_number", "direction", "service_key", F.floor(F.col("leave_time") / 3600).alias("hour"),
        F.col("location_id").alias("from_location"), "to_location", (F.col("arrived") - F.col("leave_time")).alias("run_s"),
        (F.col("planned_arrival") - F.col("stop_time")).alias("planned_s"))
    counted = runs.groupBy(*group, "run_s").agg(F.count("*").alias("n"), F.sum("planned_s").alias("planned_s"))
    return _with_enough(counted, group, "run_s").groupBy(*group).agg(
        F.sum("n").alias("n_runs"), (F.sum(F.col("run_s") * F.col("n")) / F.sum("n")).alias("mean_s"),
        (F.sum("planned_s") / F.sum("n")).alias("mean_planned_s"), F.min(F.when(F.col("enough"), F.col("run_s"))).alias("p90_s"))
