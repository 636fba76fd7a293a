"""Queries without exact SQL: estimates checked against exact answers within
their stated error, topic decoding against Python's own UTF-8 decoder, and
zoning checked for consistency."""

import math

from pyspark.sql import functions as F

from fleetflow.operators import movement
from fleetflow.plans import batch
from fleetflow.plans.tables import Tables


def test_heavy_hitters_within_bounds(spark, small_dir):
    readings = Tables(spark, small_dir).readings().where(F.col("fields_read") >= 2)
    exact = {r.deviceid: r.c for r in readings.groupBy("deviceid").agg(F.count("*").alias("c")).collect()}
    total = sum(exact.values())
    got = {r.deviceid: r.readings_est for r in batch.approx_top_devices(spark, small_dir).collect()}
    for dev, c in exact.items():
        if c >= 0.01 * total:
            assert dev in got
        if c < 0.009 * total:
            assert dev not in got
    for dev, est in got.items():
        assert abs(est - exact[dev]) <= 0.001 * total


def test_distinct_devices_per_hour_within_five_percent(spark, small_dir):
    readings = Tables(spark, small_dir).readings().where(F.col("fields_read") >= 2)
    exact = {r.h: r.c for r in readings.groupBy(F.date_trunc("hour", "arrived_at").alias("h"))
             .agg(F.countDistinct("deviceid").alias("c")).collect()}
    got = {r.window_start: r.devices
           for r in batch.approx_distinct_devices_hourly(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for hour, c in exact.items():
        assert abs(got[hour] - c) <= 0.05 * c


def test_latency_quantiles_within_rank_error(spark, small_dir):
    valid = movement.valid_readings(Tables(spark, small_dir).readings())
    delays = {}
    for r in valid.select("part", ((F.unix_micros("arrived_at") - F.unix_micros("event_time"))
                                   / F.lit(1e6)).alias("d")).collect():
        delays.setdefault(r.part, []).append(r.d)
    got = {r.part: r for r in batch.ingest_latency_quantiles(spark, small_dir).collect()}
    assert set(got) == set(delays)
    for part, values in delays.items():
        values.sort()
        n = len(values)
        assert got[part].n == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = getattr(got[part], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{name} of part {part} is not a delay of that part"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_decode_matches_python_replacement_decoding(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet").where("topic = 'device'")
    raw = {(r.topic_part, r.topic_offset): r.record_value for r in records.collect()}
    got = {(r.topic_part, r.topic_offset): (r.payload, r.valid_utf8)
           for r in batch.decode_payload(spark, small_dir).collect()}
    assert set(got) == set(raw)
    for key, value in raw.items():
        if value is None:
            assert got[key] == (None, None)
            continue
        try:
            text, ok = bytes(value).decode("utf-8"), True
        except UnicodeDecodeError:
            text, ok = bytes(value).decode("utf-8", errors="replace"), False
        assert got[key] == (text, ok)


def test_zones_assign_each_device_to_its_nearest_centre(spark, small_dir):
    zones = batch.position_clusters_kmeans(spark, small_dir, k=5).collect()
    devices = [r.deviceid for r in zones]
    assert len(devices) == len(set(devices)) > 0
    centres = {r.zone: (r.zone_latitude, r.zone_longitude) for r in zones}
    assert len(centres) <= 5

    def xyz(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    for r in zones:
        p = xyz(r.latitude, r.longitude)
        dist = {z: sum((u - v) ** 2 for u, v in zip(p, xyz(*c))) for z, c in centres.items()}
        assert dist[r.zone] <= min(dist.values()) + 1e-9
