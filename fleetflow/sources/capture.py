"""The hub capture rewritten as a segmented log, the file-based stand-in for a
partitioned event log with per-trigger offset limits.

A live hub or Kafka source bounds a micro-batch with ``maxOffsetsPerTrigger``.
A file stream can only bound the number of files per batch, so a capture that
must be drained in steps of at most N events is first written as segments of
at most N events each (``maxRecordsPerFile``), ordered by partition and offset;
``maxFilesPerTrigger=1`` then bounds every batch to N events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.schema import HUB_SCHEMA


def write_segments(events: DataFrame, path: str, max_events: int) -> str:
    """Write distinct hub events to ``path`` as files of at most ``max_events`` rows.

    Range partitioning on (part, msg_offset) keeps each segment a contiguous
    offset range of one or two partitions, and spreads the write over all tasks
    whatever the skew of senders.
    """
    if max_events < 1:
        raise ValueError("max_events must be positive")
    (events.select(*HUB_SCHEMA.fieldNames())
     .repartitionByRange("part", "msg_offset")
     .sortWithinPartitions("part", "msg_offset")
     .write.option("maxRecordsPerFile", str(max_events))
     .parquet(path))
    return path


def write_shares(events: DataFrame, path: str, max_events: int, readers: int, ranges: int) -> str:
    """Like :func:`write_segments`, dealt out to ``readers`` folders ``reader=<i>``, each a log of its own.

    The events are cut into ``ranges`` even ranges of offsets, and each range goes to one reader.
    """
    if max_events < 1:
        raise ValueError("max_events must be positive")
    (events.select(*HUB_SCHEMA.fieldNames())
     .repartitionByRange(ranges, "part", "msg_offset")
     .withColumn("reader", F.spark_partition_id() % readers)
     .sortWithinPartitions("reader", "part", "msg_offset")
     .write.option("maxRecordsPerFile", str(max_events)).partitionBy("reader")
     .parquet(path))
    return path
