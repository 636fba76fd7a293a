"""The message topic: records in the Kafka layout, decoded into envelopes."""

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.schema import TOPIC, TOPIC_SCHEMA
from fleetflow.sources.hub import stream_files


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text; each ill-formed subsequence becomes one U+FFFD. Never fails."""
    return F.make_valid_utf8(value.cast("string"))


def valid_utf8(value: Column) -> Column:
    """True for well-formed UTF-8, false when a replacement was needed, null for null."""
    return F.is_valid_utf8(value.cast("string"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Retained topic records as stored (Kafka source columns), declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Topic records as a file stream with a declared schema."""
    return stream_files(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def read_topic_kafka(spark: SparkSession, options: dict, topic: str = TOPIC,
                     starting_offsets: str = "earliest", max_events: int = 1_000_000) -> DataFrame:
    """Subscribe to the live topic; records come in the same layout as the files, with their headers.

    ``max_events`` bounds the records of a micro-batch.
    """
    raw = (spark.readStream.format("kafka").options(**options)
           .option("includeHeaders", "true").option("maxOffsetsPerTrigger", str(max_events))
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        F.col("topic"), F.col("partition").alias("topic_part"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("record_time"), F.col("timestampType").alias("time_type"),
        F.col("key").alias("record_key"), F.col("value").alias("record_value"), "headers")


def envelope_headers() -> Column:
    """Record headers that carry the hub event's place and arrival time (in microseconds)."""
    values = {"part": F.col("part"), "msg_offset": F.col("msg_offset"), "arrived_at": F.unix_micros("arrived_at")}
    return F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value"))
                     for k, v in values.items()])


def relayed_messages(records: DataFrame) -> DataFrame:
    """Relayed records as envelopes of the hub events they copy, restored from their headers."""
    def header(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")

    return records.select(header("part").cast("int").alias("part"), header("msg_offset").cast("long").alias("msg_offset"),
                          F.timestamp_micros(header("arrived_at").cast("long")).alias("arrived_at"),
                          decode_utf8(F.col("record_value")).alias("payload"))


def topic_messages(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records of one topic as envelopes: part, msg_offset, arrived_at, payload."""
    return (records.where(F.col("topic") == topic)
            .select(F.col("topic_part").alias("part"),
                    F.col("topic_offset").alias("msg_offset"),
                    F.col("record_time").alias("arrived_at"),
                    decode_utf8(F.col("record_value")).alias("payload")))


def decoded_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Each record of the topic with its decoded payload and a UTF-8 validity flag."""
    return (records.where(F.col("topic") == topic)
            .select("topic_part", "topic_offset",
                    decode_utf8(F.col("record_value")).alias("payload"),
                    valid_utf8(F.col("record_value")).alias("valid_utf8")))


def invalid_utf8_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records whose non-null value is not well-formed UTF-8, for quarantine."""
    return (records.where((F.col("topic") == topic) & F.col("record_value").isNotNull()
                          & ~valid_utf8(F.col("record_value")))
            .select("topic_part", "topic_offset",
                    decode_utf8(F.col("record_key")).alias("record_key"),
                    F.octet_length(F.col("record_value")).cast("int").alias("value_bytes")))
