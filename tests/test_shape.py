"""Output shapes: audit lines, number text, dashboard JSON, cells, relay records, decoding."""

from pyspark.sql import functions as F
from fleetflow.sources.topic import decoded_records, invalid_utf8_records, topic_messages

READINGS = "part int, msg_offset long, arrived_at timestamp, pos int, timestamp string, " \
           "deviceid int, latitude double, longitude double, fields_read int"


def readings_df(spark, rows):
    return spark.createDataFrame(
        [(0, i, None, 0, t, d, la, lo, 4) for i, (t, d, la, lo) in enumerate(rows)], READINGS)


def topic_df(spark, values):
    rows = [("device", 0, i, None, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, topic_part int, topic_offset long, record_time timestamp, "
              "time_type int, record_key binary, record_value binary")


def test_decode_never_fails_and_marks_invalid_bytes(spark):
    # Made-up record values: valid UTF-8, a stray Latin-1 byte, a null value.
    values = [bytearray("café".encode("utf-8")), bytearray(b"caf\xe9 ok"), None]
    out = decoded_records(topic_df(spark, values)).orderBy("topic_offset").collect()
    assert [r.payload for r in out] == ["café", "caf� ok", None]
    assert [r.valid_utf8 for r in out] == [True, False, None]
    bad = invalid_utf8_records(topic_df(spark, values)).collect()
    assert [r.topic_offset for r in bad] == [1]


def test_topic_messages_keep_other_topics_out(spark):
    df = topic_df(spark, [bytearray(b"{}")]).unionByName(
        topic_df(spark, [bytearray(b"{}")]).withColumn("topic", F.lit("other")))
    assert topic_messages(df).count() == 1
