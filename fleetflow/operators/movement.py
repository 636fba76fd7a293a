"""Movement analytics over valid readings: event time, distance, speed, stops, sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.geo import haversine_km, on_earth
from fleetflow.functions.timeparse import event_time, timestamp_format
from fleetflow.operators.sequence import RANGE, ranged, with_previous
from fleetflow.schema import arrival_key

#: Order of a device's valid readings: event time, then arrival key.
EVENT_ORDER = ["event_time", "arrived_at", "part", "msg_offset", "pos"]
ARRIVAL_ORDER = ["arrived_at", "part", "msg_offset", "pos"]


def reading_event_times(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp read, each with its parsed event time (or null)."""
    return (readings.where(F.col("fields_read") >= 1)
            .select("part", "msg_offset", "pos", "deviceid", "timestamp",
                    event_time(F.col("timestamp")).alias("event_time")))


def timestamp_format_profile(readings: DataFrame) -> DataFrame:
    """How many readings carry each timestamp form."""
    return (readings.where(F.col("fields_read") >= 1)
            .groupBy(timestamp_format(F.col("timestamp")).alias("format"))
            .agg(F.count(F.lit(1)).alias("readings")))


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings usable for movement: read in full, placed on Earth, with an event time."""
    # The parsed time comes from a generator, so the filter below cannot be
    # rewritten into a second evaluation of the parse.
    timed = (readings.where((F.col("fields_read") == 4)
                            & on_earth(F.col("latitude"), F.col("longitude")))
             .select("*", F.explode(F.array(event_time(F.col("timestamp")))).alias("event_time")))
    return (timed.where(F.col("event_time").isNotNull())
            .select("part", "msg_offset", "arrived_at", "pos", "deviceid", "event_time",
                    "latitude", "longitude"))


def steps(valid: DataFrame) -> DataFrame:
    """Each valid reading with its predecessor in the device's event-time order."""
    prev = with_previous(ranged(valid, "deviceid", EVENT_ORDER), "deviceid", EVENT_ORDER, F.col(RANGE),
                         ["event_time", "latitude", "longitude"])
    return prev.withColumn(
        "distance_km",
        F.when(F.col("has_prev"), haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                                               F.col("latitude"), F.col("longitude"))))


def distance_travelled(valid: DataFrame) -> DataFrame:
    """Per device: number of valid readings and the summed great-circle distance."""
    return (steps(valid).groupBy("deviceid")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km")))


def daily_distance(valid: DataFrame) -> DataFrame:
    """Per device and UTC day of event time: valid readings and distance; a step counts on the day it ends."""
    return (steps(valid).groupBy("deviceid", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km")))


def stop_dwell(stops: DataFrame) -> DataFrame:
    """Per device: number of stops and the seconds spent in them."""
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    return stops.groupBy("deviceid").agg(F.count(F.lit(1)).alias("stops"), F.sum(seconds).alias("dwell_seconds"))


def position_jumps(valid: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Readings whose speed from the previous valid reading exceeds ``max_kmh``."""
    s = steps(valid).where(F.col("has_prev"))
    elapsed = (F.unix_micros(F.col("event_time")) - F.unix_micros(F.col("prev_event_time"))) / 1e6
    s = s.select("deviceid", "part", "msg_offset", "pos", "distance_km",
                 elapsed.cast("double").alias("elapsed_seconds"))
    speed = F.col("distance_km") / (F.col("elapsed_seconds") / 3600.0)
    return (s.where(F.col("elapsed_seconds") > 0)
            .withColumn("speed_kmh", speed)
            .where(F.col("speed_kmh") > max_kmh))


def device_sessions(valid: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Activity sessions per device: a new one starts after an arrival gap over ``gap``.

    Starts are found with a bucketed previous-row scan; readings before the first
    start of a bucket belong to the session carried in from earlier buckets,
    resolved on a per-bucket summary.
    """
    from pyspark.sql import Window
    gap_us = int(gap_minutes * 60 * 1000000)
    prev = with_previous(ranged(valid, "deviceid", ARRIVAL_ORDER), "deviceid", ARRIVAL_ORDER, F.col(RANGE), ["arrived_at"])
    starts = prev.withColumn(
        "_start", ~F.col("has_prev")
        | ((F.unix_micros("arrived_at") - F.unix_micros("prev_arrived_at")) > gap_us))
    w = (Window.partitionBy("deviceid", RANGE).orderBy(*ARRIVAL_ORDER)
         .rowsBetween(Window.unboundedPreceding, 0))
    runs = starts.withColumn("_run", F.max(F.when(F.col("_start"), F.col("arrived_at"))).over(w))
    partial = (runs.groupBy("deviceid", RANGE, "_run")
               .agg(F.count(F.lit(1)).alias("readings"), F.max("arrived_at").alias("_end")))
    last_start = partial.groupBy("deviceid", RANGE).agg(F.max("_run").alias("_last"))
    wb = Window.partitionBy("deviceid").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.select("deviceid", RANGE,
                              F.max("_last").over(wb).alias("_carry"))
    resolved = (partial.join(carry, ["deviceid", RANGE], "left")
                .withColumn("session_start", F.coalesce("_run", "_carry")))
    return (resolved.groupBy("deviceid", "session_start")
            .agg(F.max("_end").alias("session_end"), F.sum("readings").cast("long").alias("readings")))


def stop_points(valid: DataFrame, radius_km: float = 0.1, min_dwell_minutes: float = 10.0,
                rows_per_bucket: int = 1000000) -> DataFrame:
    """Runs of readings within ``radius_km`` of an anchor lasting at least ``min_dwell``.

    The anchor rule is sequential; :mod:`fleetflow.operators.stops` scans each
    device in buckets of about ``rows_per_bucket`` readings and stitches the
    buckets exactly, so a device with a large share of the data is not one task.
    """
    from fleetflow.operators.stops import stop_points as bucketed_stop_points
    return bucketed_stop_points(valid, radius_km, min_dwell_minutes, rows_per_bucket)


def home_location(valid: DataFrame, scale: float = 100.0) -> DataFrame:
    """Each device's most frequent cell of ``1/scale`` degrees; ties to smaller cells."""
    cells = valid.select("deviceid",
                         F.floor(F.col("latitude") * scale).cast("int").alias("cell_lat"),
                         F.floor(F.col("longitude") * scale).cast("int").alias("cell_lon"))
    counted = cells.groupBy("deviceid", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("cell_readings"))
    rank = F.struct(F.col("cell_readings"), (-F.col("cell_lat")).alias("a"),
                    (-F.col("cell_lon")).alias("b"))
    return (counted.groupBy("deviceid")
            .agg(F.max_by(F.struct("cell_lat", "cell_lon", "cell_readings"), rank).alias("w"),
                 F.sum("cell_readings").cast("long").alias("total_readings"))
            .select("deviceid", "w.cell_lat", "w.cell_lon", "w.cell_readings", "total_readings"))


def grid_daily_counts(valid: DataFrame) -> DataFrame:
    """Readings and distinct devices per UTC day and one-degree cell."""
    return (valid.groupBy(F.to_date("event_time").alias("day"),
                          F.floor("latitude").cast("int").alias("cell_lat"),
                          F.floor("longitude").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("deviceid").alias("devices")))


def latest_by_event_time(valid: DataFrame) -> DataFrame:
    """Each device's newest valid reading by its own clock, arrival key breaking ties."""
    order = F.struct("event_time", arrival_key())
    return (valid.groupBy("deviceid")
            .agg(F.max_by(F.struct("event_time", "latitude", "longitude", "arrived_at"),
                          order).alias("w"))
            .select("deviceid", "w.event_time", "w.latitude", "w.longitude", "w.arrived_at"))


def out_of_order_devices(valid: DataFrame) -> DataFrame:
    """Devices whose last-arrived valid reading is not their newest by event time."""
    return (valid.groupBy("deviceid")
            .agg(F.max_by("event_time", arrival_key()).alias("arrived_event_time"),
                 F.max("event_time").alias("newest_event_time"))
            .where(F.col("arrived_event_time") < F.col("newest_event_time")))


def _delay_seconds():
    return (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)


def late_readings(valid: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Readings that reached the hub more than ``max_delay`` after the device recorded them."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return (valid.where(delay_us > int(max_delay_seconds * 1000000))
            .select("part", "msg_offset", "pos", "deviceid", "event_time", "arrived_at",
                    _delay_seconds().cast("double").alias("delay_seconds")))


def latency_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hub partition: count and approximate p50/p95/p99 of device-to-hub delay."""
    q = F.percentile_approx(_delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (valid.groupBy("part")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("part", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def dedup_readings(valid: DataFrame) -> DataFrame:
    """One row per distinct (device, instant, position) with copies and first arrival."""
    return (valid.groupBy("deviceid", "event_time", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrived_at")))
