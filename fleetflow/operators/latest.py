"""The keyed device table: last write to arrive wins.

A write is ordered by its arrival key (arrived_at, part, msg_offset, pos), never
by the timestamp text. ``max_by`` is a declarative aggregate, so Spark combines
map-side before the exchange on ``deviceid``: hot devices (the default-row
device 0, a chatty device) cost one partial row per task, not a skewed reducer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.schema import arrival_key

VALUE_COLUMNS = ["timestamp", "latitude", "longitude"]
KEY_COLUMNS = ["arrived_at", "part", "msg_offset", "pos"]


def latest_per_device(readings: DataFrame, order: Column = None) -> DataFrame:
    """One row per deviceid: the values of its last-arrived reading.

    ``order`` replaces the arrival key, for example with event time.
    """
    order = arrival_key() if order is None else order
    return (readings.groupBy("deviceid")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS), order).alias("w"))
            .select("deviceid", "w.timestamp", "w.latitude", "w.longitude"))


def latest_writes(readings: DataFrame) -> DataFrame:
    """Each device's last-arrived reading with its arrival key."""
    return (readings.groupBy("deviceid")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS, *KEY_COLUMNS), arrival_key()).alias("w"))
            .select("deviceid", "w.*"))


def _rank(stored: bool) -> Column:
    """Candidate order: a stored row without arrival time ranks below every reading."""
    has_key = F.col("arrived_at").isNotNull() if stored else F.lit(True)
    return F.struct(has_key.alias("has_key"), arrival_key())


def merge_device_table(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings into a stored table so each device keeps its last-arrived write.

    A winning reading replaces all three values and brings its arrival key; a
    stored row that wins is kept unchanged. Merging the same readings again, in
    any split or order, gives the same table.
    """
    table_cols = ["deviceid"] + VALUE_COLUMNS + KEY_COLUMNS
    old = stored.select(F.col("deviceid").cast("long").alias("deviceid"),
                        *VALUE_COLUMNS, *KEY_COLUMNS).withColumn("_rank", _rank(True))
    new = (readings.select(F.col("deviceid").cast("long").alias("deviceid"),
                           *VALUE_COLUMNS, *KEY_COLUMNS)
           .withColumn("_rank", _rank(False)))
    both = old.unionByName(new)
    return (both.groupBy("deviceid")
            .agg(F.max_by(F.struct(*VALUE_COLUMNS, *KEY_COLUMNS), F.col("_rank")).alias("w"))
            .select("deviceid", *[F.col("w." + c).alias(c) for c in table_cols[1:]]))


def table_as_of(stored: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """The table as it stood at an arrival instant: merge only readings that had arrived."""
    return merge_device_table(stored, readings.where(F.col("arrived_at") <= F.lit(as_of)))


def merge_topic_writes(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings from the topic into a table that remembers which rows came from relayed records.

    The greatest arrival key wins, nulls lowest. On equal keys a relayed reading (``relayed`` is true) beats one of
    a retained record (false), and both beat a row stored before (null), in whatever order and split they are merged.
    """
    columns = VALUE_COLUMNS + KEY_COLUMNS + ["relayed"]
    both = stored.select("deviceid", *columns).unionByName(readings.select(F.col("deviceid").cast("long").alias("deviceid"), *columns))
    return (both.groupBy("deviceid").agg(F.max_by(F.struct(*columns), F.struct(*KEY_COLUMNS, "relayed")).alias("w"))
            .select("deviceid", "w.*"))
