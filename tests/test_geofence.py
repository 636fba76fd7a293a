"""Zones against direct distance tests, across the 180° meridian, at the poles and at any size."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from fleetflow.operators.geofence import in_zones, nearest_devices, peak_occupancy, usable_zones
from test_stops import haversine

ZONE = "zone_id long, name string, latitude double, longitude double, radius_km double"


def made_up_places(seed=3):
    rng = random.Random(seed)
    around = [(0.0, 180.0), (0.0, -180.0), (89.9999, 10.0), (-90.0, 0.0), (50.0, 8.0), (0.0, 0.0), (12.5, 179.9)]
    places = [(lat + rng.uniform(-d, d), lon + rng.uniform(-d, d)) for lat, lon in around for d in (0.0005, 0.05, 5.0) for _ in range(12)]
    return [(max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in places] + around


def test_positions_in_zones_match_all_pairs(spark):
    places, rng = made_up_places(), random.Random(9)
    zones = [(i, None, *rng.choice(places), r) for i, r in enumerate([0.0, 0.03, 0.5, 5.0, 80.0, 600.0, 9000.0, 20100.0, 1e9] * 8)]
    bad = [(900, "x", None, 0.0, 1.0), (901, "x", 0.0, 0.0, float("nan")), (902, "x", 91.0, 0.0, 1.0), (903, "x", 0.0, 0.0, float("inf")),
           (904, "x", 0.0, 0.0, -1.0), (905, "x", 0.0, 0.0, None)]
    positions = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "deviceid int, latitude double, longitude double")
    got = in_zones(positions, usable_zones(spark.createDataFrame(zones + bad, ZONE))).select("deviceid", "zone.zone_id").collect()
    want = sorted((i, z[0]) for i, p in enumerate(places) for z in zones if haversine(*p, z[2], z[3]) <= z[4])
    assert sorted(map(tuple, got)) == want and len({z for _, z in want}) == len(zones)


def test_nearest_devices_match_a_full_sort(spark):
    places = made_up_places(4)
    places += places[:9]
    positions = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "deviceid int, latitude double, longitude double")
    centres = [(0.0, -179.999), (90.0, 0.0), (-45.0, 100.0), (50.0, 8.0), places[3]]
    zones = spark.createDataFrame([(i, "same", *c, None) for i, c in enumerate(centres)] + [(77, "x", None, 1.0, 1.0)], ZONE)
    for k, some in ((3, positions), (20, positions), (3, positions.where("deviceid < 2")), (3, positions.limit(0))):
        held = {r.deviceid for r in some.collect()}
        got = sorted((r.zone_id, r.rank, r.deviceid, r.distance_km) for r in nearest_devices(some, zones, k).collect())
        want = [(z, n + 1, i, d) for z, c in enumerate(centres)
                for n, (d, i) in enumerate(sorted((haversine(*places[i], *c), i) for i in held)[:k])]
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert all(abs(g[3] - w[3]) < 1e-6 for g, w in zip(got, want))
        # At the pole, rounding alone sets equal places apart.
        assert [g[2] for g in got if g[0] != 1] == [w[2] for w in want if w[0] != 1]


def test_no_zones_hold_nothing(spark):
    positions = spark.createDataFrame([(1, 0.0, 0.0)], "deviceid int, latitude double, longitude double")
    assert in_zones(positions, spark.createDataFrame([], ZONE)).where(F.lit(True)).count() == 0


def test_peak_occupancy_reads_the_readings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(0, i, datetime(2024, 1, 1, 0, i), 0, i % 2, datetime(2024, 1, 1, 0, i), 0.0, 0.0) for i in range(6)]
    valid = spark.createDataFrame(rows, "part int, msg_offset long, arrived_at timestamp, pos int, deviceid int, "
                                        "event_time timestamp, latitude double, longitude double")
    peaks = peak_occupancy(valid.mapInArrow(counted, valid.schema), spark.createDataFrame([(5, "x", 0.0, 0.0, 1.0)], ZONE))
    assert [(r.zone_id, r.peak_devices, r.peak_at) for r in peaks.collect()] == [(5, 2, datetime(2024, 1, 1, 0, 1))]
    assert read.value == len(rows)
