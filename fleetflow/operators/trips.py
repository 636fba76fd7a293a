"""Trips: a device's journeys from one stop to its next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.geo import haversine_km
from fleetflow.operators.sequence import RANGE, latest_before, ranged, with_previous
from fleetflow.operators.stops import ARRIVAL_ORDER, find_stops

ORDER = ["t_us", *ARRIVAL_ORDER]


def device_trips(valid: DataFrame, rows_per_bucket: int = 1000000) -> DataFrame:
    """One row for every two stops of a device that follow each other, with the distance covered in between.

    Every reading after a stop's last one, up to and with the next stop's first, belongs
    to the trip; the distance is that of the steps leading to them. Readings are numbered and
    scanned within even ranges, so that a device with much of the data is many tasks.
    """
    stops, points = find_stops(valid, rows_per_bucket=rows_per_bucket)
    place = ["bucket", "at"]
    trips = with_previous(ranged(stops, "deviceid", place), "deviceid", place, F.col(RANGE),
                          ["last_bucket", "last_at", "last_us", "lat", "lon"]).where("has_prev")

    ends = stops.select("deviceid", F.col("last_bucket").alias("bucket"), F.col("last_at").alias("at"), F.lit(True).alias("ends"))
    marks = (stops.select("deviceid", *place, F.lit(False).alias("ends")).union(ends)
             .groupBy("deviceid", *place).agg(F.max("ends").alias("ends"))
             .withColumn("mark", F.struct("ends", "bucket", "at")).drop("ends"))
    number = F.row_number().over(Window.partitionBy("deviceid", "bucket").orderBy(*ORDER)) - 1
    numbered = points.withColumn("at", number.cast("long")).join(marks, ["deviceid", *place], "left")
    moved = with_previous(numbered, "deviceid", ORDER, F.col("bucket"), ["latitude", "longitude"])
    since = latest_before(moved, "deviceid", ORDER, F.col("bucket"), "mark", "since")
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    distances = (since.where("since.ends").groupBy("deviceid", "since.bucket", "since.at").agg(F.sum(step).alias("distance_km"))
                 .select("deviceid", F.col("bucket").alias("prev_last_bucket"), F.col("at").alias("prev_last_at"), "distance_km"))
    return trips.join(distances, ["deviceid", "prev_last_bucket", "prev_last_at"]).select(
        "deviceid", F.timestamp_micros("prev_last_us").alias("start_time"), F.timestamp_micros("start_us").alias("end_time"),
        F.col("prev_lat").alias("start_latitude"), F.col("prev_lon").alias("start_longitude"),
        F.col("lat").alias("end_latitude"), F.col("lon").alias("end_longitude"), "distance_km")
