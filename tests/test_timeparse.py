"""Event times from the timestamp forms devices send."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetflow.functions.timeparse import event_time, timestamp_format

UTC = dt.timezone.utc


def parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", event_time(F.col("t")).alias("e"),
                     timestamp_format(F.col("t")).alias("f")).orderBy("i").collect()
    return [(r.e, r.f) for r in rows]


def at(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize("text, instant, form", [
    ("2026-03-02T10:11:12Z", at(2026, 3, 2, 10, 11, 12), "iso_utc"),
    ("2026-03-02T10:11:12.5Z", at(2026, 3, 2, 10, 11, 12, 500000), "iso_utc"),
    ("2026-03-02T10:11:12.123456789Z", at(2026, 3, 2, 10, 11, 12, 123456), "iso_utc"),
    ("2026-03-02T10:11:12.1234567+05:30", at(2026, 3, 2, 4, 41, 12, 123456), "iso_offset"),
    ("2026-03-02T10:11:12-02:00", at(2026, 3, 2, 12, 11, 12), "iso_offset"),
    ("2026-03-02 10:11:12", at(2026, 3, 2, 10, 11, 12), "plain"),
    ("1772446272000", at(2026, 3, 2, 10, 11, 12), "epoch_ms"),
    ("0", at(1970, 1, 1), "epoch_ms"),
    ("", None, "empty"),
    ("unknown", None, "other"),
    ("null", None, "other"),
    (" 2026-03-02T10:11:12Z", None, "other"),
    ("2026-03-02T10:11:12z", None, "other"),
    ("2026-03-02T24:00:00Z", None, "other"),
    ("2026-02-30T10:11:12Z", None, "other"),
    ("2026-03-02T10:11:60Z", None, "other"),
    ("2026-03-02T10:11:12.Z", None, "other"),
    ("2026-03-02T10:11:12+05", None, "other"),
    ("1234567890123456", None, "other"),
    ("-5", None, "other"),
])
def test_forms(spark, text, instant, form):
    (got, kind), = parse(spark, [text])
    # Session time is UTC, so collected timestamps are naive UTC wall clocks.
    assert got == instant
    assert kind == form
