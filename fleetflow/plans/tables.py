"""Loading the job's tables from a data folder, and the shared derived inputs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators.framing import readings
from fleetflow.schema import CONSUMER_OFFSETS_SCHEMA, DEVICE_TABLE_SCHEMA, SENTENCE_SCHEMA, ZONE_SCHEMA
from fleetflow.sources.hub import distinct_events, envelope, read_hub
from fleetflow.sources.topic import read_topic, topic_messages


class Tables:
    """The tables of one data folder, by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def hub(self) -> DataFrame:
        """The hub capture as stored (repeats included)."""
        return read_hub(self.spark, self.path("hub_messages"))

    def hub_events(self) -> DataFrame:
        """Each captured event once, all columns."""
        return distinct_events(self.hub())

    def hub_messages(self) -> DataFrame:
        """Each captured event once, in the envelope."""
        return envelope(self.hub_events())

    def topic_records(self) -> DataFrame:
        return read_topic(self.spark, self.path("topic_records"))

    def topic_messages(self) -> DataFrame:
        return topic_messages(self.topic_records())

    def device_data(self) -> DataFrame:
        return self.spark.read.schema(DEVICE_TABLE_SCHEMA).parquet(self.path("device_data"))

    def consumer_offsets(self) -> DataFrame:
        return self.spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(self.path("consumer_offsets"))

    def sentences(self) -> DataFrame:
        return self.spark.read.schema(SENTENCE_SCHEMA).parquet(self.path("sentences"))

    def zones(self) -> DataFrame:
        return self.spark.read.schema(ZONE_SCHEMA).parquet(self.path("zones"))

    def documents(self) -> DataFrame:
        return self.spark.read.parquet(self.path("documents")).select("doc_id", "text")

    def readings(self, keep_fragment: bool = False) -> DataFrame:
        """Readings of every distinct hub event (the input of counting reports).

        Repeated deliveries are identical rows, so their readings are identical
        too. Parsing comes first, map-side, and the repeats are then dropped by a
        hash aggregate over the small reading rows (with a map-side partial
        pass), so no payload text is shuffled or sorted.
        """
        return readings(envelope(self.hub()), keep_fragment).distinct()

    def readings_and_faults(self) -> DataFrame:
        """:meth:`readings` with the ``fragment`` of those not read in full, so that little text is shuffled."""
        rows = readings(envelope(self.hub()), keep_fragment=True)
        return rows.withColumn("fragment", F.when(F.col("fields_read") < 4, F.col("fragment"))).distinct()

    def readings_with_repeats(self) -> DataFrame:
        """Readings of the capture as stored. A repeated event repeats identical
        readings with the same arrival key, so last-arrival and min/max results are
        unchanged and the deduplicating shuffle of payloads is skipped."""
        return readings(envelope(self.hub()))
