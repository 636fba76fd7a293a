"""Schemas, field order, defaults and ordering keys shared by every job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Captured hub events, one row per delivery.
HUB_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("payload", T.StringType()),
])

#: Topic records in the Kafka source layout.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("time_type", T.IntegerType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])

#: The stored device table: one row per device with the arrival key of its write.
DEVICE_TABLE_SCHEMA = T.StructType([
    T.StructField("deviceid", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

SENTENCE_SCHEMA = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("sentence", T.StringType()),
])

#: Named circular geofences.
ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
])

#: Common message envelope every source is normalised to.
ENVELOPE_COLUMNS = ["part", "msg_offset", "arrived_at", "payload"]

#: The four reading fields in the order they are read, with their defaults.
#: A fragment keeps the fields read before the first failure; the failing field
#: and every later one take these defaults.
FIELDS = ["timestamp", "deviceid", "latitude", "longitude"]
DEFAULTS = {"timestamp": "", "deviceid": 0, "latitude": 0.0, "longitude": 0.0}

READING_COLUMNS = ["part", "msg_offset", "arrived_at", "pos",
                   "timestamp", "deviceid", "latitude", "longitude", "fields_read"]

#: Topic the relay publishes to, and the column family of the device table.
TOPIC = "device"
FAMILY = "cf"

#: Kafka producer acknowledgement used by the relay: the partition leader only.
RELAY_ACKS = "1"


def arrival_key(prefix: str = "") -> Column:
    """Ordering of writes: (arrived_at, part, msg_offset, pos), compared in order."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ("arrived_at", "part", "msg_offset", "pos")])
