"""The event hub: captured events read as the common message envelope.

The capture delivers some events twice (same part and msg_offset, identical
row). Jobs whose result does not change under repeats (latest-per-device,
min/max) skip deduplication and its shuffle; counting jobs call
:func:`distinct_events` first.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.schema import ENVELOPE_COLUMNS, HUB_SCHEMA
from fleetflow.sinks import files
from fleetflow.sources.seen import first_deliveries


#: Bytes of files that a micro-batch reads, unless the caller says otherwise; a larger file is a batch of its own.
MAX_BYTES = 1 << 28


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """A parquet file stream over a folder, or over a single file given by its path.

    A file stream watches a folder; a single file is read as its folder filtered
    to that file name. Schemas are always declared, never inferred. Batches are bounded by
    bytes or by ``max_files_per_trigger``, so that a task's share of one doesn't grow with the backlog.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BYTES))
    if files.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_hub(spark: SparkSession, path: str) -> DataFrame:
    """The capture as stored, with a declared schema (no inference)."""
    return spark.read.schema(HUB_SCHEMA).parquet(path)


def read_hub_stream(spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None,
                    ) -> DataFrame:
    """The capture as a file stream with a declared schema.

    ``max_files_per_trigger`` bounds each micro-batch; with a log written in
    segments of at most N events (see :func:`fleetflow.sources.capture.write_segments`)
    a value of 1 bounds each batch to N events.
    """
    return stream_files(spark, path, HUB_SCHEMA, max_files_per_trigger)


def read_hub_kafka(spark: SparkSession, options: dict, max_events: int = 1_000_000) -> DataFrame:
    """The live hub through its Kafka-compatible endpoint, as a stream of envelopes.

    Connection options (servers, topic, credentials) come from the caller and are
    never stored. ``max_events`` maps to ``maxOffsetsPerTrigger``.
    """
    raw = spark.readStream.format("kafka").options(**options).option("maxOffsetsPerTrigger", str(max_events)).load()
    return raw.select(
        F.col("partition").cast("int").alias("part"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("partition_key"),
        F.lit(None).cast("string").alias("content_type"),
        F.expr("make_valid_utf8(cast(value AS STRING))").alias("payload"),
    )


def distinct_events(hub: DataFrame) -> DataFrame:
    """Each captured event once: repeats share (part, msg_offset) and are identical.

    In a stream a repeat in any later batch is dropped too, by the ranges of offsets seen so
    far (:mod:`fleetflow.sources.seen`).
    """
    return first_deliveries(hub) if hub.isStreaming else hub.dropDuplicates(["part", "msg_offset"])


def envelope(hub: DataFrame) -> DataFrame:
    """Project hub rows to the common envelope (part, msg_offset, arrived_at, payload)."""
    return hub.select(*ENVELOPE_COLUMNS)


def hub_messages(hub: DataFrame) -> DataFrame:
    """Distinct hub events in the envelope: the input of every 'hub messages' job."""
    return envelope(distinct_events(hub))
