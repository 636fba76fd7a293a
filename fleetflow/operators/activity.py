"""Fleet activity reports: who sends, how much, through which gateway, and who is new or stale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_activity(readings: DataFrame) -> DataFrame:
    """Per device with a readable id: readings, full readings, messages, first and last arrival."""
    r = readings.where(F.col("fields_read") >= 2)
    return (r.groupBy("deviceid")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("fields_read") == 4, 1)).alias("full_readings"),
                 F.countDistinct("part", "msg_offset").alias("messages"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at")))


def gateway_devices(readings_with_key: DataFrame) -> DataFrame:
    """Readings and messages per (gateway key, device) for events sent by a gateway."""
    r = readings_with_key.where(F.col("partition_key").startswith("gw-") & (F.col("fields_read") >= 2))
    return (r.groupBy("partition_key", "deviceid")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("part", "msg_offset").alias("messages")))


def coverage_gaps(readings_with_key: DataFrame, hub: DataFrame, min_share: float = 0.5,
                  min_hours: int = 24) -> DataFrame:
    """Hours in which a gateway that usually relays readings sent none with a readable device.

    A gateway usually relays if it did so in ``min_share`` of the hours between its first and
    last, and in ``min_hours`` at least. Hours run up to the newest hour of the hub, which may be incomplete.
    """
    hour = F.date_trunc("hour", "arrived_at")
    active = readings_with_key.where("fields_read >= 2").select("partition_key", hour.alias("hour_start")).distinct()
    seconds = F.unix_seconds(F.max("hour_start")) - F.unix_seconds(F.min("hour_start"))
    usual = (active.groupBy("partition_key")
             .agg(F.min("hour_start").alias("first"), F.count(F.lit(1)).alias("hours"), (seconds / 3600 + 1).alias("span"))
             .where((F.col("hours") >= min_hours) & (F.col("hours") >= min_share * F.col("span"))))
    # One row: the newest hour.
    newest = hub.agg(F.max(hour).alias("newest"))
    hours = (usual.join(F.broadcast(newest), F.col("first") < F.col("newest"))
             .select("partition_key", F.explode(F.sequence("first", "newest", F.expr("interval 1 hour"))).alias("hour_start"), "newest")
             .where("hour_start < newest").drop("newest"))
    return hours.join(active, ["partition_key", "hour_start"], "left_anti")


def new_devices(readings: DataFrame, table: DataFrame) -> DataFrame:
    """Devices with a readable id in the hub but no row in the stored table."""
    seen = (readings.where(F.col("fields_read") >= 2).groupBy("deviceid")
            .agg(F.min("arrived_at").alias("first_arrived_at"),
                 F.count(F.lit(1)).alias("readings")))
    known = table.select(F.col("deviceid").alias("_known"))
    return seen.join(known, seen["deviceid"].cast("long") == known["_known"], "left_anti")


def stale_devices(table: DataFrame, hub: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Table rows not refreshed within ``max_age`` of the newest hub arrival."""
    now = hub.select(F.max("arrived_at")).scalar()
    cutoff = now - F.expr(f"INTERVAL {int(max_age_hours * 3600 * 1000000)} MICROSECONDS")
    return (table.where(F.col("arrived_at").isNull() | (F.col("arrived_at") < cutoff))
            .select("deviceid", "arrived_at"))


def top_senders(messages_with_key: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partition keys with the most distinct events, ties by key."""
    counts = (messages_with_key.where(F.col("partition_key").isNotNull())
              .groupBy("partition_key").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("partition_key").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("partition_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "partition_key", "events")


def heavy_hitter_devices(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all readings with a readable id.

    Counts are exact: the per-device aggregate combines map-side, so its input
    to the exchange is one row per device per task, whatever the skew.
    """
    r = readings.where(F.col("fields_read") >= 2)
    counts = r.groupBy("deviceid").agg(F.count(F.lit(1)).alias("readings_est"))
    total = counts.select(F.sum("readings_est")).scalar()
    return counts.where(F.col("readings_est") >= total * F.lit(share))


def distinct_devices_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per arrival hour (HyperLogLog++)."""
    r = readings.where(F.col("fields_read") >= 2)
    return (r.groupBy(F.date_trunc("hour", "arrived_at").alias("window_start"))
            .agg(F.approx_count_distinct("deviceid", rsd).alias("devices")))


def hourly_volume(readings_outer: DataFrame) -> DataFrame:
    """Messages, readings and full readings per (part, arrival hour).

    Input has one row per fragment plus one row with null ``pos`` for a message
    without fragments, so each message is counted by its first row.
    """
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return (readings_outer.groupBy("part", F.date_trunc("hour", "arrived_at").alias("window_start"))
            .agg(F.count(F.when(first, 1)).alias("messages"),
                 F.count("pos").alias("readings"),
                 F.count(F.when(F.col("pos").isNotNull() & (F.col("fields_read") == 4), 1))
                 .alias("full_readings")))
