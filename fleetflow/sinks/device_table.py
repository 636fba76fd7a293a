"""The device table: one row per device, kept as versions (see :mod:`fleetflow.sinks.snapshots`).

Where the catalog supports ``MERGE INTO`` (for example a lakehouse table),
:func:`merge_sql` gives the equivalent statement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.operators.latest import merge_device_table, merge_topic_writes
from fleetflow.schema import DEVICE_TABLE_SCHEMA
from fleetflow.sinks.snapshots import Snapshots


class DeviceTable(Snapshots):
    """A folder of table versions; one row per device in each."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, DEVICE_TABLE_SCHEMA)

    def initialize(self, stored: DataFrame) -> int:
        """Seed the table with rows stored before this run, unless it already has versions."""
        current = self.current_version()
        return self.write(stored.select(*DEVICE_TABLE_SCHEMA.fieldNames())) if current is None else current

    def merge(self, readings: DataFrame) -> int:
        """Merge readings into the newest version and write the result as a new version.

        Idempotent: merging the same readings again writes an identical table.
        """
        return self.write(merge_device_table(self.read(), readings))

    def rebuild(self, readings: DataFrame) -> int:
        """Write a version from ``readings`` alone; rows of earlier versions are not kept."""
        return self.write(merge_device_table(self.spark.createDataFrame([], self.schema), readings))


class TopicFedTable(DeviceTable):
    """A device table filled from the topic, where relayed and older records can have equal arrival keys.

    Each row keeps whether it came from a relayed record, so that batches may come in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        Snapshots.__init__(self, spark, root, T.StructType([*DEVICE_TABLE_SCHEMA.fields, T.StructField("relayed", T.BooleanType())]))

    def initialize(self, stored: DataFrame) -> int:
        current = self.current_version()
        return self.write(stored.select(*DEVICE_TABLE_SCHEMA.fieldNames(), F.lit(None).cast("boolean").alias("relayed"))) if current is None else current

    def merge(self, readings: DataFrame) -> int:
        return self.write(merge_topic_writes(self.read(), readings))


def merge_sql(table: str, updates_view: str) -> str:
    """``MERGE INTO`` for catalogs that support it: the same last-arrival rule."""
    return f"""
MERGE INTO {table} t
USING (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY deviceid
                                 ORDER BY arrived_at DESC, part DESC, msg_offset DESC, pos DESC) AS rn
    FROM {updates_view}) WHERE rn = 1
) s
ON t.deviceid = s.deviceid
WHEN MATCHED AND (t.arrived_at IS NULL
                  OR struct(s.arrived_at, s.part, s.msg_offset, s.pos)
                     > struct(t.arrived_at, t.part, t.msg_offset, t.pos))
  THEN UPDATE SET *
WHEN NOT MATCHED THEN INSERT *
"""
