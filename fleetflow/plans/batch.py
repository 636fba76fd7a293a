"""Batch jobs and reports over one data folder.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a DataFrame. Jobs that write an output (a quarantine, a clustered copy, a table
version) write under the session's work folder and return what they wrote,
read back.
"""

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import activity, geofence, latest, movement, quality, shape, trips, words
from fleetflow.operators.framing import extract_fields as _extract_fields
from fleetflow.operators.framing import split_objects as _split_objects
from fleetflow.operators.framing import readings as _readings
from fleetflow.operators.sequence import RANGE, ranged, with_previous
from fleetflow.plans.tables import Tables
from fleetflow.session import new_work_dir, saved
from fleetflow.sinks.device_table import DeviceTable
from fleetflow.sinks.outputs import EVENT_KEY, read_batches, write_batch
from fleetflow.sinks.snapshots import Snapshots
from fleetflow.sources.topic import decoded_records, invalid_utf8_records as _invalid_utf8

UTC = dt.timezone.utc
#: Readings that one task sorts at a time, about, when they are written by device.
SORTED_TOGETHER = 1_000_000
DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=UTC)


# Framing and parsing -------------------------------------------------------

def split_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hub message cut into object fragments at each closing brace."""
    return _split_objects(Tables(spark, data_dir).hub_messages())


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fragment parsed as one JSON object, the four fields read independently."""
    fields = _extract_fields(_split_objects(Tables(spark, data_dir).hub_messages()))
    return fields.select("part", "msg_offset", "pos", "is_json",
                         "timestamp", "deviceid", "latitude", "longitude")


def default_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete reading per fragment, with the first-failure default rule."""
    return Tables(spark, data_dir).readings()


def storage_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.storage_projection(Tables(spark, data_dir).readings())


def dashboard_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.dashboard_projection(Tables(spark, data_dir).readings())


def dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.dashboard_json(Tables(spark, data_dir).readings())


def relay_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.relay_record(Tables(spark, data_dir).hub_messages())


def device_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.device_cells(Tables(spark, data_dir).readings())


def device_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.table_cells(Tables(spark, data_dir).device_data())


def reading_audit_log(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Append one line per reading to the audit output; lines it already holds are not added again."""
    return _audited(shape.reading_audit(Tables(spark, data_dir).readings()), out_dir, EVENT_KEY)


def raw_message_audit(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Append the two log lines of each raw message to the audit output, once."""
    return _audited(shape.raw_audit(Tables(spark, data_dir).hub_messages()), out_dir, ("part", "msg_offset", "source"))


def _audited(lines: DataFrame, out_dir: str, key: tuple) -> DataFrame:
    out = out_dir or new_work_dir(lines.sparkSession, "audit")
    write_batch(lines, out, uuid.uuid4().hex, 0, key)
    return read_batches(lines.sparkSession, out, lines.schema)


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_records(Tables(spark, data_dir).topic_records())


def invalid_utf8_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose value is not UTF-8, written to their own quarantine output."""
    out = os.path.join(new_work_dir(spark, "invalid-utf8"), "quarantine")
    _invalid_utf8(Tables(spark, data_dir).topic_records()).write.parquet(out)
    return spark.read.parquet(out)


# Device table ---------------------------------------------------------------

def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each device was last seen: its last-arrived reading, defaults included."""
    return latest.latest_per_device(Tables(spark, data_dir).readings_with_repeats())


def clean_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Tables(spark, data_dir).readings_with_repeats()
    return latest.latest_per_device(r.where(F.col("fields_read") == 4))


def defaulted_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Tables(spark, data_dir).readings_with_repeats()
    won = (r.groupBy("deviceid")
           .agg(F.max_by(F.struct("fields_read", "timestamp", "latitude", "longitude"),
                         F.struct("arrived_at", "part", "msg_offset", "pos")).alias("w")))
    return (won.select("deviceid", "w.fields_read", "w.timestamp", "w.latitude", "w.longitude")
            .where(F.col("fields_read") < 4))


def device_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hub readings into the stored table as a new version; return that version."""
    t = Tables(spark, data_dir)
    table = DeviceTable(spark, new_work_dir(spark, "device-table"))
    table.initialize(t.device_data())
    table.merge(t.readings_with_repeats())
    return table.read()


def device_table_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return latest.table_as_of(t.device_data(), t.readings_with_repeats(), as_of)


def device_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading that changes a device's stored values, in arrival order."""
    t = Tables(spark, data_dir)
    stored = t.device_data().select(
        "deviceid", "timestamp", "latitude", "longitude", "arrived_at", "part", "msg_offset", "pos",
        F.col("arrived_at").isNotNull().alias("_has_key"), F.lit(True).alias("_stored"))
    floor = stored.select(F.col("deviceid").alias("_dev"),
                          F.struct("_has_key", "arrived_at", "part", "msg_offset", "pos").alias("_floor"))
    reads = t.readings_with_repeats().select(
        F.col("deviceid").cast("long").alias("deviceid"), "timestamp", "latitude", "longitude",
        "arrived_at", "part", "msg_offset", "pos",
        F.lit(True).alias("_has_key"), F.lit(False).alias("_stored"))
    key = F.struct("_has_key", "arrived_at", "part", "msg_offset", "pos")
    effective = (reads.join(floor, reads["deviceid"] == floor["_dev"], "left")
                 .where(F.col("_floor").isNull() | (key >= F.col("_floor")))
                 .drop("_dev", "_floor"))
    items = stored.unionByName(effective)
    order = ["_has_key", "arrived_at", "part", "msg_offset", "pos"]
    prev = with_previous(ranged(saved(items, "stored-and-read"), "deviceid", order), "deviceid", order, F.col(RANGE),
                         ["timestamp", "latitude", "longitude"], prefix="old_")
    same = (F.col("timestamp").eqNullSafe(F.col("old_timestamp"))
            & F.col("latitude").eqNullSafe(F.col("old_latitude"))
            & F.col("longitude").eqNullSafe(F.col("old_longitude")))
    changes = prev.where(~F.col("_stored") & (~F.col("has_prev") | ~same))
    return changes.select(
        "deviceid", "part", "msg_offset", "pos", "arrived_at",
        "old_timestamp", "old_latitude", "old_longitude",
        F.col("timestamp").alias("new_timestamp"), F.col("latitude").alias("new_latitude"),
        F.col("longitude").alias("new_longitude"))


def stale_devices(spark: SparkSession, data_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    t = Tables(spark, data_dir)
    table = latest.merge_device_table(t.device_data(), t.readings_with_repeats())
    return activity.stale_devices(table, t.hub(), max_age_hours)


def clustered(readings: DataFrame, n: int, ranges: int) -> DataFrame:
    """Readings in ``n`` partitions, each device in one of them.

    Readings are sorted in ``ranges`` even ranges. A partition takes its devices from each range as they come, so its task
    sorts nothing, and a device's readings stand together there, apart from those of the largest devices.
    """
    order = ["deviceid", "arrived_at", "part", "msg_offset", "pos"]
    return readings.repartitionByRange(ranges, *order).sortWithinPartitions(*order).repartition(n, "deviceid")


def clustered_device_write(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Write every reading so that each device's readings land in exactly one of ``n`` files."""
    out = os.path.join(new_work_dir(spark, "clustered"), "readings")
    rows = saved(Tables(spark, data_dir).readings(), "readings")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // SORTED_TOGETHER))
    clustered(rows, n, ranges).write.parquet(out)
    return spark.read.parquet(out)


def replay_topic_rebuild(spark: SparkSession, data_dir: str, table_dir: str = None) -> DataFrame:
    """Rebuild the device table from the whole retained topic, from the earliest offset.

    The result is a new version of the table in ``table_dir`` and keeps no rows of earlier ones.
    """
    table = DeviceTable(spark, table_dir or new_work_dir(spark, "replayed-table"))
    table.rebuild(_readings(Tables(spark, data_dir).topic_messages()))
    return (table.read().select(F.col("deviceid").cast("int").alias("deviceid"),
                                "timestamp", "latitude", "longitude"))


def topic_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's last-arrived reading over the topic alone, to compare with the hub-fed table."""
    return latest.latest_writes(_readings(Tables(spark, data_dir).topic_messages()))


def reading_backfill(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Parse the whole capture into a readings table partitioned by arrival date,
    with a quarantine of partial reads. A rerun into the same folder writes new
    versions of both, which replace the earlier ones for readers.

    The capture is parsed once: readings are saved, with the fragments of partial reads
    alone, and both tables are written from there. Days are written by as many tasks
    as their size asks for.
    """
    root = out_dir or new_work_dir(spark, "backfill")
    t = Tables(spark, data_dir)
    parsed = saved(t.readings_and_faults(), "parsed")
    rows = parsed.drop("fragment").withColumn("arrival_date", F.to_date("arrived_at"))
    bad = quality.quarantine(parsed)
    table = Snapshots(spark, os.path.join(root, "readings"), rows.schema)
    table.write(rows.hint("rebalance", "arrival_date"), ["arrival_date"])
    Snapshots(spark, os.path.join(root, "quarantine"), bad.schema).write(bad)
    return table.read().select("part", "msg_offset", "arrived_at", "pos", "timestamp", "deviceid",
                               "latitude", "longitude", "fields_read", "arrival_date")


def hub_capture_compaction(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Rewrite the capture without repeats, clustered by part and sorted by offset."""
    out = out_dir or os.path.join(new_work_dir(spark, "compacted"), "hub_messages")
    (Tables(spark, data_dir).hub_events()
     .repartitionByRange("part", "msg_offset").sortWithinPartitions("part", "msg_offset")
     .write.parquet(out))
    return spark.read.parquet(out)


def resume_ingest(spark: SparkSession, data_dir: str, group: str = "relay-main",
                  state_dir: str = None) -> DataFrame:
    """Read from the hub only the events ``group`` has not committed, then commit them.

    New commits go to this job's own commit log under ``state_dir``; the input
    commit history is never modified. A second run after completion reads nothing.
    """
    from fleetflow.plans.incremental import resume
    root = state_dir or new_work_dir(spark, "resume")
    t = Tables(spark, data_dir)
    return resume(spark, t.hub_messages(), t.consumer_offsets(), root, group)


# Quality reports ------------------------------------------------------------

def parse_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_outcomes(Tables(spark, data_dir).readings())


def quarantine_bad_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments not read in full, written as their own output; readings are unchanged."""
    out = os.path.join(new_work_dir(spark, "quarantine"), "fragments")
    quality.quarantine(Tables(spark, data_dir).readings(keep_fragment=True)) \
        .write.parquet(out)
    return spark.read.parquet(out)


def out_of_range_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_range_positions(Tables(spark, data_dir).readings())


def message_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.message_size_profile(Tables(spark, data_dir).hub())


def hub_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(Tables(spark, data_dir).hub())


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_payloads(Tables(spark, data_dir).hub())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.consumer_lag(t.consumer_offsets(), t.hub(), t.topic_records())


def relay_reconciliation(spark: SparkSession, data_dir: str, group: str = "relay-main") -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.relay_reconciliation(t.hub(), t.topic_records(), t.consumer_offsets(), group)


def timestamp_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.timestamp_format_profile(Tables(spark, data_dir).readings())


def reading_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.reading_event_times(Tables(spark, data_dir).readings())


# Fleet activity -------------------------------------------------------------

def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_activity(Tables(spark, data_dir).readings())


def gateway_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of gateway messages, each once, with the gateway's key."""
    keyed = Tables(spark, data_dir).hub().where(F.col("partition_key").startswith("gw-"))
    return _readings(keyed.select("part", "msg_offset", "arrived_at", "payload", "partition_key")).distinct()


def gateway_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.gateway_devices(gateway_readings(spark, data_dir))


def gateway_coverage_gaps(spark: SparkSession, data_dir: str, min_share: float = 0.5, min_hours: int = 24) -> DataFrame:
    """Hours without a reading from a gateway that usually relays some."""
    return activity.coverage_gaps(gateway_readings(spark, data_dir), Tables(spark, data_dir).hub(), min_share, min_hours)


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.new_devices(t.readings(), t.device_data())


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return activity.top_senders(Tables(spark, data_dir).hub_events(), k)


def approx_top_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return activity.heavy_hitter_devices(Tables(spark, data_dir).readings(), share)


def approx_distinct_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.distinct_devices_hourly(Tables(spark, data_dir).readings_with_repeats())


# Movement -------------------------------------------------------------------

def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.valid_readings(Tables(spark, data_dir).readings())


def _valid(spark, data_dir):
    return movement.valid_readings(Tables(spark, data_dir).readings())


def device_distance_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.distance_travelled(_valid(spark, data_dir))


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each device covered per UTC day, for mileage reports."""
    return movement.daily_distance(_valid(spark, data_dir))


def stop_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops and time spent in them per device, for depot and idle-time reports."""
    return movement.stop_dwell(device_stop_points(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    return movement.position_jumps(_valid(spark, data_dir), max_kmh)


def device_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.stop_points(_valid(spark, data_dir))


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every journey of a device from one stop to its next, with times, places and distance."""
    return trips.device_trips(_valid(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    return movement.device_sessions(_valid(spark, data_dir), gap_minutes)


def device_home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.home_location(_valid(spark, data_dir))


def geo_grid_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.grid_daily_counts(_valid(spark, data_dir))


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.latest_by_event_time(
        movement.valid_readings(Tables(spark, data_dir).readings_with_repeats()))


def out_of_order_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.out_of_order_devices(
        movement.valid_readings(Tables(spark, data_dir).readings_with_repeats()))


def late_readings(spark: SparkSession, data_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    return movement.late_readings(_valid(spark, data_dir), max_delay_seconds)


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.latency_quantiles(_valid(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.dedup_readings(_valid(spark, data_dir))


def position_clusters_kmeans(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    from fleetflow.operators.zones import position_clusters
    v = movement.valid_readings(Tables(spark, data_dir).readings_with_repeats())
    return position_clusters(saved(movement.latest_by_event_time(v), "device-positions"), k, seed)


# Zones ----------------------------------------------------------------------

def reading_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with the geofences it lies in."""
    return geofence.reading_zones(_valid(spark, data_dir), Tables(spark, data_dir).zones())


def zone_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device entered and left each zone."""
    return geofence.entries_and_exits(_valid(spark, data_dir), Tables(spark, data_dir).zones())


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most devices in each zone at the same time, for yard and depot capacity."""
    return geofence.peak_occupancy(_valid(spark, data_dir), Tables(spark, data_dir).zones())


def zone_nearest_devices(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The devices now closest to each zone, as a dispatch list."""
    newest = saved(latest_by_event_time(spark, data_dir), "device-positions")
    return geofence.nearest_devices(newest, Tables(spark, data_dir).zones(), k)


# Word count -----------------------------------------------------------------

def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.split_words(Tables(spark, data_dir).sentences())


def running_word_count(spark: SparkSession, data_dir: str, ids_per_bucket: int = 4096) -> DataFrame:
    w = words.split_words(Tables(spark, data_dir).sentences())
    return words.running_word_count(w, "sentence_id", ids_per_bucket)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_totals(words.split_words(Tables(spark, data_dir).sentences()))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return words.top_words(word_totals(spark, data_dir), k)


def word_count_documents(spark: SparkSession, data_dir: str, ids_per_bucket: int = 256) -> DataFrame:
    docs = Tables(spark, data_dir).documents()
    w = words.split_words(docs, "doc_id", "text")
    return words.running_word_count(w, "doc_id", ids_per_bucket)
