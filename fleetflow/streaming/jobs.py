"""Structured Streaming jobs.

Every job takes a checkpoint folder (its saved progress) and a trigger. With
``trigger=None`` it drains what is available and stops (``availableNow``), which
is how backfills and tests run; with ``trigger="10 seconds"`` it runs
continuously. Outputs are written per micro-batch (see :mod:`fleetflow.sinks.outputs`)
or as a new table version, so a retried or replayed batch never adds a second copy.
"""

import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.operators import shape
from fleetflow.operators.activity import hourly_volume
from fleetflow.operators.framing import default_on_error, extract_fields, readings, split_pieces
from fleetflow.operators.latest import KEY_COLUMNS, VALUE_COLUMNS, latest_writes
from fleetflow.operators.quality import latest_commits
from fleetflow.operators.words import number_occurrences, split_words
from fleetflow.schema import DEVICE_TABLE_SCHEMA, FIELDS, RELAY_ACKS, SENTENCE_SCHEMA, TOPIC, arrival_key
from fleetflow.sinks import files
from fleetflow.sinks.device_table import DeviceTable, TopicFedTable
from fleetflow.sinks.outputs import EVENT_KEY, DashboardFeed, Hours, Run, read_batches, write_batch, write_changes
from fleetflow.sources.hub import distinct_events, envelope, read_hub_stream, stream_files
from fleetflow.sources.topic import decode_utf8, envelope_headers, read_topic_kafka, relayed_messages, topic_messages

#: How often the relay saves hub progress when it runs continuously.
RELAY_INTERVAL = "10 seconds"
#: The consumer group in whose name the relay reads the hub.
RELAY_GROUP = "relay-main"
#: What tells one raw audit line from another.
RAW_KEY = ("part", "msg_offset", "source")
#: Rows of the device table as readings have them, with an int id.
READING_TABLE_SCHEMA = T.StructType([T.StructField("deviceid", T.IntegerType()), *DEVICE_TABLE_SCHEMA.fields[1:]])


def _start(writer, checkpoint: str, name: str, trigger: Optional[str]):
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


def _changelog(root: str, checkpoint: str):
    """A foreachBatch function adding each batch's updated rows to a changelog."""
    run = Run(SparkSession.active(), checkpoint)
    return lambda batch, batch_id: write_changes(batch, root, run, batch_id)


# Sources ---------------------------------------------------------------------

def hub_source(spark: SparkSession, hub: DataFrame, out_dir: str, checkpoint: str,
               trigger: Optional[str] = None):
    """Stream hub events into envelopes, each event once, into a parquet output."""
    msgs = envelope(distinct_events(hub))
    writer = msgs.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, "hub_source", trigger)


def topic_source(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                 topic: str = TOPIC, trigger: Optional[str] = None):
    """Stream topic records of one topic into envelopes, into a parquet output."""
    msgs = topic_messages(records, topic)
    writer = msgs.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, "topic_source", trigger)


# Relay -----------------------------------------------------------------------

RELAY_LOG_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
])


def relay(spark: SparkSession, hub: DataFrame, topic_dir: Optional[str], checkpoint: str,
          kafka_options: Optional[dict] = None, topic: str = TOPIC,
          trigger: Optional[str] = RELAY_INTERVAL):
    """Copy every hub event unchanged to the topic, with a null key.

    With ``kafka_options`` records go to Kafka with leader-only acknowledgement
    (at least once) and carry the hub envelope in headers; otherwise they are
    appended to a topic log folder (exactly once, through the file sink's commit
    log) that keeps the envelope as columns.
    """
    events = envelope(distinct_events(hub))
    records = events.select("arrived_at", *shape.relay_columns(topic))
    if kafka_options:
        out = records.select("key", "value", envelope_headers().alias("headers"))
        writer = (out.writeStream.format("kafka").options(**kafka_options)
                  .option("topic", topic).option("kafka.acks", RELAY_ACKS))
    else:
        writer = records.writeStream.format("parquet").option("path", topic_dir).outputMode("append")
    return _start(writer, checkpoint, "hub_topic_relay", trigger)


def relay_log_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The relay's topic log read as a stream of envelopes with the hub arrival key."""
    log = stream_files(spark, topic_dir, RELAY_LOG_SCHEMA)
    return log.select("part", "msg_offset", "arrived_at", decode_utf8(F.col("value")).alias("payload"))


# Ingest ------------------------------------------------------------------------

class Outputs:
    """Where an ingest run writes: audit logs, the device table, optional extras."""

    def __init__(self, root: str):
        self.root = root
        self.raw_audit = os.path.join(root, "raw_audit")
        self.reading_audit = os.path.join(root, "reading_audit")
        self.table = os.path.join(root, "device_table")
        self.storage = os.path.join(root, "storage")
        self.dashboard = os.path.join(root, "dashboard")
        self.feed = os.path.join(root, "dashboard_feed")


def ingest_batch(batch: DataFrame, batch_id: int, run: Run, outputs: Outputs, table: DeviceTable,
                 feed: Optional[DashboardFeed] = None) -> None:
    """One micro-batch of the loader: audit raw messages, parse, audit readings, upsert.

    The batch and its readings are cached once and feed every output.
    """
    batch = batch.persist()
    try:
        write_batch(shape.raw_audit(batch), outputs.raw_audit, run, batch_id, RAW_KEY)
        parsed = readings(batch).persist()
        try:
            write_batch(shape.reading_audit(parsed), outputs.reading_audit, run, batch_id, EVENT_KEY)
            table.merge(parsed)
            if feed is not None:
                feed.push(shape.dashboard_json(parsed), run, batch_id)
        finally:
            parsed.unpersist()
    finally:
        batch.unpersist()


def ingest(spark: SparkSession, messages: DataFrame, outputs: Outputs, checkpoint: str,
           stored: Optional[DataFrame] = None, dashboard=None, trigger: Optional[str] = None,
           table: Optional[DeviceTable] = None):
    """The loader stream: messages -> raw audit, readings -> reading audit and table upsert.

    ``stored`` seeds the device table when it has no version yet. The dashboard
    feed is off unless an endpoint is given as ``dashboard``. ``table`` replaces the table in ``outputs``.
    """
    table = table or DeviceTable(spark, outputs.table)
    if stored is not None:
        table.initialize(stored)
    feed = None if dashboard is None else DashboardFeed(spark, outputs.feed, dashboard)
    run = Run(spark, checkpoint)
    writer = messages.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, run, outputs, table, feed))
    return _with_retries(feed, lambda: _start(writer, checkpoint, "device_ingest", trigger))


def _with_retries(feed: Optional[DashboardFeed], start):
    """Start a stream, and send again before and after it what the feed could not deliver."""
    if feed is not None:
        feed.retry()
    query = start()
    if feed is not None and not query.isActive:
        feed.retry()
    return query


def telemetry_job(spark: SparkSession, hub: DataFrame, stored: DataFrame, root: str,
                  dashboard=None, kafka_options: Optional[dict] = None,
                  trigger: Optional[str] = None) -> Outputs:
    """The whole job: relay hub events to the topic, then audit, parse and upsert.

    Two streaming queries, each with its own saved progress. With ``kafka_options`` the
    topic between them is the broker's, otherwise a log folder. With ``trigger``
    set both run continuously; otherwise each drains what is available in turn.
    """
    outputs = Outputs(root)
    topic_dir = os.path.join(root, "topic")
    relay(spark, hub, topic_dir, os.path.join(root, "_relay_progress"), kafka_options,
          trigger=trigger)
    if kafka_options:
        messages = relayed_messages(read_topic_kafka(spark, kafka_options))
    else:
        messages = relay_log_messages(spark, topic_dir)
    ingest(spark, messages, outputs,
           os.path.join(root, "_ingest_progress"), stored, dashboard, trigger)
    return outputs


def outstanding(hub: DataFrame, commits: DataFrame, group: str = RELAY_GROUP) -> DataFrame:
    """The hub stream from where ``group`` stopped reading: each partition from its latest commit, or whole without one."""
    starts = latest_commits(commits.where((F.col("consumer_group") == group) & (F.col("source") == "hub"))).select(
        F.col("part"), F.col("committed_offset").alias("_start"))
    return hub.join(starts, "part", "left").where(F.col("_start").isNull() | (F.col("msg_offset") >= F.col("_start"))).select(hub.columns)


def relay_commits(spark: SparkSession, topic_dir: str, group: str = RELAY_GROUP) -> DataFrame:
    """The relay's position per hub partition, by the records that it has appended to the topic."""
    return (spark.read.schema(RELAY_LOG_SCHEMA).parquet(topic_dir).groupBy("part")
            .agg((F.max("msg_offset") + 1).alias("committed_offset"), F.current_timestamp().alias("committed_at"))
            .select(F.lit(group).alias("consumer_group"), F.lit("hub").alias("source"), "part", "committed_offset", "committed_at"))


def topic_fed_job(spark: SparkSession, hub: DataFrame, commits: DataFrame, retained: DataFrame, stored: DataFrame,
                  root: str, trigger: Optional[str] = None) -> Outputs:
    """Relay what is outstanding to a topic that already has records, and fill the device table from the topic alone.

    ``retained`` is the stream of the records that the topic held before, and ``commits`` says how far the relay had
    read the hub. The relay appends to the topic; the loader reads retained and appended records, the latter
    with the place and arrival time of the hub event they copy. Relay and loader keep their own progress under ``root``, so
    each goes on where it stopped, whatever happened to the other. The audits of retained and relayed records are
    separate outputs, as a record of each can have the same partition and offset.
    """
    outputs, topic_dir = Outputs(root), os.path.join(root, "topic")
    relay(spark, outstanding(hub, commits), topic_dir, os.path.join(root, "_relay_progress"), trigger=trigger)
    if trigger is None:
        relay_commits(spark, topic_dir).write.mode("append").parquet(os.path.join(root, "commits"))
    table = TopicFedTable(spark, outputs.table)
    table.initialize(stored)
    for name, messages, relayed in (("retained", topic_messages(retained), False), ("relayed", relay_log_messages(spark, topic_dir), True)):
        ingest(spark, messages.withColumn("relayed", F.lit(relayed)), Outputs(os.path.join(root, name)),
               os.path.join(root, f"_{name}_progress"), trigger=trigger, table=table)
    return outputs


def fan_out(spark: SparkSession, hub: DataFrame, root: str, checkpoint: str,
            trigger: Optional[str] = None) -> Outputs:
    """One pass per batch feeding raw audit, storage and dashboard outputs.

    The batch is read once and cached for all outputs. Stored readings keep their
    place in the hub, which tells a replayed reading from a new one.
    """
    outputs, run = Outputs(root), Run(spark, checkpoint)

    def write(batch, batch_id):
        batch = batch.persist()
        try:
            write_batch(shape.raw_audit(batch), outputs.raw_audit, run, batch_id, RAW_KEY)
            parsed = readings(batch).persist()
            try:
                write_batch(parsed.select(*EVENT_KEY, *FIELDS), outputs.storage, run, batch_id, EVENT_KEY)
                write_batch(shape.dashboard_json(parsed), outputs.dashboard, run, batch_id, EVENT_KEY)
            finally:
                parsed.unpersist()
        finally:
            batch.unpersist()

    msgs = envelope(distinct_events(hub))
    _start(msgs.writeStream.foreachBatch(write), checkpoint, "fan_out", trigger)
    return outputs


def dashboard_feed(spark: SparkSession, hub: DataFrame, endpoint, root: str, checkpoint: str,
                   trigger: Optional[str] = None) -> DashboardFeed:
    """Push one ``message`` event per reading to a caller-supplied endpoint (opt-in)."""
    feed, run = DashboardFeed(spark, Outputs(root).feed, endpoint), Run(spark, checkpoint)
    stream = envelope(distinct_events(hub)).writeStream.foreachBatch(
        lambda df, bid: feed.push(shape.dashboard_json(readings(df)), run, bid))
    _with_retries(feed, lambda: _start(stream, checkpoint, "dashboard_feed", trigger))
    return feed


# Streamed keyed results ------------------------------------------------------------
#
# Aggregates run in update mode: each batch emits the keys it changed, and the
# emitted rows go to a changelog. The current result is, per key, the row
# of the latest batch, which a reader gets with one aggregate over the log.

def latest_positions(spark: SparkSession, hub: DataFrame, log_dir: str, checkpoint: str,
                     trigger: Optional[str] = None):
    """Last-arrived reading per device as a stateful streaming aggregate (update mode).

    No watermark: a late reading replaces the stored one whenever its arrival
    key is greater, and nothing is dropped as too late. State holds one row per
    device, partially aggregated before the shuffle, so hot devices stay cheap.
    """
    r = readings(envelope(hub))
    agg = (r.groupBy("deviceid")
           .agg(F.max_by(F.struct(*VALUE_COLUMNS, *KEY_COLUMNS), arrival_key()).alias("w"))
           .select("deviceid", *[F.col("w." + c).alias(c) for c in VALUE_COLUMNS + KEY_COLUMNS]))
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog(log_dir, checkpoint))
    return _start(writer, checkpoint, "latest_positions", trigger)


def bounded_drain(spark: SparkSession, log_dir: str, table_dir: str, checkpoint: str,
                  stored: Optional[DataFrame] = None) -> list:
    """Drain a segmented hub log, one segment per batch, into the device table.

    With segments of at most N events no batch reads more than N events. Each share of the log
    (:func:`fleetflow.sources.capture.write_shares`) has a stream of its own, with its own progress; they run side
    by side, each batch in one task, and stop when the backlog is empty. A batch keeps the last reading of each of
    its devices, and the table takes in those of all batches at the end, so a batch costs the same however
    large the table is. Returns the finished queries, whose progress lists each batch's input rows.
    """
    table, changes = DeviceTable(spark, table_dir), f"{table_dir}_changes"
    if stored is not None:
        table.initialize(stored)

    def start(share: str):
        progress = os.path.join(checkpoint, share)
        run = Run(spark, progress)
        parsed = readings(envelope(read_hub_stream(spark, os.path.join(log_dir, share), max_files_per_trigger=1)))
        return (parsed.writeStream.foreachBatch(lambda df, bid: write_batch(latest_writes(df.coalesce(1)), changes, run, bid))
                .option("checkpointLocation", progress).queryName(f"bounded_drain_{share}").trigger(availableNow=True).start())

    queries = [start(name) for name in files.list_children(spark, log_dir) if name.startswith("reader=")]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    table.merge(read_batches(spark, changes, READING_TABLE_SCHEMA))
    return queries


def word_count(spark: SparkSession, sentences: DataFrame, log_dir: str, checkpoint: str,
               trigger: Optional[str] = None):
    """Running totals per word over the sentence stream; each batch emits the
    totals of the words it saw. A restart resumes from the saved state."""
    totals = split_words(sentences).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_changelog(log_dir, checkpoint))
    return _start(writer, checkpoint, "word_count", trigger)


def message_fragments(msgs: DataFrame) -> DataFrame:
    """Fragments of each message plus one row with null ``pos`` for a message that
    has none, so per-message counts see every message."""
    return (msgs.select("part", "msg_offset", "arrived_at",
                        F.posexplode_outer(split_pieces(F.col("payload"))).alias("pos", "piece"))
            .select("part", "msg_offset", "arrived_at", F.col("pos").cast("int").alias("pos"),
                    F.when(F.col("pos").isNotNull(), F.concat("piece", F.lit("}"))).alias("fragment")))


VOLUME_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("full_readings", T.LongType()),
])


def hourly_volume_stream(spark: SparkSession, hub: DataFrame, out_dir: str, checkpoint: str,
                         trigger: Optional[str] = None) -> Hours:
    """Messages, readings and full readings per (part, arrival hour) as a windowed stream.

    Each hour is written once it is final, and nothing is dropped as late (see
    :class:`fleetflow.sinks.outputs.Hours`). A drain ends with the hours that are still open.
    """
    hours = Hours(spark, out_dir, VOLUME_SCHEMA, Run(spark, checkpoint))
    writer = envelope(distinct_events(hub)).writeStream.foreachBatch(lambda df, bid: hours.add(
        hourly_volume(default_on_error(extract_fields(message_fragments(df)))), bid))
    _start(writer, checkpoint, "hourly_volume", trigger)
    if trigger is None:
        hours.end()
    return hours


def word_occurrences(spark: SparkSession, sentences: DataFrame, out_dir: str, checkpoint: str,
                     trigger: Optional[str] = None):
    """Every word of the sentence stream with its count so far, each occurrence once."""
    writer = (number_occurrences(split_words(sentences)).writeStream.format("parquet")
              .option("path", out_dir).outputMode("append"))
    return _start(writer, checkpoint, "word_occurrences", trigger)


def read_sentences_stream(spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None):
    """The sentence source as a file stream with a declared schema."""
    return stream_files(spark, path, SENTENCE_SCHEMA, max_files_per_trigger)
