"""The keyed device table: last arrival wins, merges are idempotent and order-free."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetflow.operators.latest import latest_per_device, merge_device_table, table_as_of
from fleetflow.sinks.device_table import DeviceTable
from fleetflow.session import new_work_dir

READINGS = "part int, msg_offset long, arrived_at timestamp, pos int, timestamp string, " \
           "deviceid int, latitude double, longitude double, fields_read int"
TABLE = "deviceid long, timestamp string, latitude double, longitude double, " \
        "arrived_at timestamp, part int, msg_offset long, pos int"
T0 = dt.datetime(2026, 3, 2)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_last_arrival_wins_not_greatest_timestamp(spark):
    rows = [
        (0, 1, at(1), 0, "2026-03-09T00:00:00Z", 7, 1.0, 1.0, 4),
        (0, 2, at(2), 0, "2020-01-01T00:00:00Z", 7, 2.0, 2.0, 4),   # older text, later arrival
        (1, 0, at(2), 0, "x", 8, 3.0, 3.0, 4),
        (0, 2, at(2), 1, "", 0, 0.0, 0.0, 0),                        # defaulted, device 0
        (1, 5, at(2), 0, "y", 8, 4.0, 4.0, 4),                       # same instant, later offset
    ]
    df = spark.createDataFrame(rows, READINGS)
    got = {r.deviceid: (r.timestamp, r.latitude) for r in latest_per_device(df).collect()}
    assert got == {7: ("2020-01-01T00:00:00Z", 2.0), 8: ("y", 4.0), 0: ("", 0.0)}


def brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[2], r[0], r[1], r[3])
        if r[5] not in best or key > best[r[5]][0]:
            best[r[5]] = (key, (r[4], r[6], r[7]))
    return {d: v for d, (_, v) in best.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.integers(0, 30), st.integers(0, 3),
                          st.integers(0, 5), st.floats(-90, 90)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_latest_matches_brute_force_under_any_partitioning(spark, raw, parts):
    # Unique arrival keys, as the data guarantees.
    seen, rows = set(), []
    for part, off, minute, pos, dev, lat in raw:
        if (part, off, pos) in seen:
            continue
        seen.add((part, off, pos))
        rows.append((part, off, at(minute), pos, f"t{off}", dev, lat, -lat, 4))
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, READINGS).repartition(parts)
    got = {r.deviceid: (r.timestamp, r.latitude, r.longitude) for r in latest_per_device(df).collect()}
    assert got == brute_latest(rows)


def test_merge_keeps_newer_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([
        (7, "old", 1.0, 1.0, at(10), 0, 100, 0),
        (8, "legacy", 2.0, 2.0, None, None, None, None),
        (9, "keep", 3.0, 3.0, at(0), 0, 1, 0),
    ], TABLE)
    reads = spark.createDataFrame([
        (0, 50, at(5), 0, "stale", 7, 9.0, 9.0, 4),     # arrived before the stored write
        (0, 51, at(6), 0, "new", 8, 5.0, 5.0, 4),       # beats a row without arrival key
        (0, 52, at(7), 0, "fresh", 10, 6.0, 6.0, 4),
    ], READINGS)
    once = merge_device_table(stored, reads)
    twice = merge_device_table(once, reads)
    view = lambda df: sorted((r.deviceid, r.timestamp, r.latitude) for r in df.collect())
    assert view(once) == [(7, "old", 1.0), (8, "new", 5.0), (9, "keep", 3.0), (10, "fresh", 6.0)]
    assert view(twice) == view(once)
    halves = merge_device_table(merge_device_table(stored, reads.where("msg_offset = 52")),
                                reads.where("msg_offset <> 52"))
    assert view(halves) == view(once)


def test_table_as_of_ignores_later_arrivals(spark):
    stored = spark.createDataFrame([(7, "old", 1.0, 1.0, None, None, None, None)], TABLE)
    reads = spark.createDataFrame([
        (0, 1, at(5), 0, "a", 7, 2.0, 2.0, 4),
        (0, 2, at(50), 0, "b", 7, 3.0, 3.0, 4),
        (0, 3, at(60), 0, "c", 11, 4.0, 4.0, 4),
    ], READINGS)
    got = sorted((r.deviceid, r.timestamp) for r in table_as_of(stored, reads, at(30)).collect())
    assert got == [(7, "a")]


def test_device_table_versions_are_readable_and_merge_is_repeatable(spark):
    table = DeviceTable(spark, new_work_dir(spark, "test-device-table"))
    assert table.read().count() == 0
    stored = spark.createDataFrame([(7, "old", 1.0, 1.0, None, None, None, None)], TABLE)
    table.initialize(stored)
    assert table.initialize(stored) == 1
    reads = spark.createDataFrame([(0, 1, at(5), 0, "a", 7, 2.0, 2.0, 4)], READINGS)
    v2 = table.merge(reads)
    v3 = table.merge(reads)
    assert (v2, v3) == (2, 3)
    assert [r.timestamp for r in table.read(1).collect()] == ["old"]
    assert sorted(table.read().collect()) == sorted(table.read(2).collect())
