"""Stop detection against a direct sequential scan, with one device holding most
readings, stops that cross bucket boundaries, jitter near the radius and ties
in event time."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetflow.operators import stops
from fleetflow.operators.stops import stop_points

RADIUS_KM = 0.1
DWELL_US = 10 * 60 * 1000000
EARTH_KM = 6371.0088


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_KM * math.asin(math.sqrt(min(a, 1.0)))


def brute_force(rows):
    """rows: (deviceid, t_us, seq, lat, lon); order by event time, then seq."""
    out = []
    for dev in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        run = None
        for _, t, _, lat, lon in ordered:
            if run is not None and haversine(run[0], run[1], lat, lon) <= RADIUS_KM:
                run[3], run[4] = t, run[4] + 1
                continue
            if run is not None and run[3] - run[2] >= DWELL_US:
                out.append((dev, run[2], run[3], run[0], run[1], run[4]))
            run = [lat, lon, t, t, 1]
        if run is not None and run[3] - run[2] >= DWELL_US:
            out.append((dev, run[2], run[3], run[0], run[1], run[4]))
    return sorted(out)


def synthetic_track(seed=11):
    """Made-up positions: device 1 sends most readings and alternates long parked
    spells (with jitter up to about the radius) and drives; others are sparse."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    t0 = 1772409600 * 1000000
    for dev, n in ((1, 1500), (2, 60), (3, 40), (4, 1)):
        lat, lon, t = 10.0 + dev, 20.0 + dev, t0
        parked = True
        for _ in range(n):
            if rnd.random() < 0.03:
                parked = not parked
            if parked:
                jitter = rnd.choice([0.0, 0.0003, 0.0008, 0.00089, 0.0009])
                plat, plon = lat + rnd.uniform(-jitter, jitter), lon
            else:
                lat += rnd.uniform(0.001, 0.01)
                lon += rnd.uniform(-0.01, 0.01)
                plat, plon = lat, lon
            t += rnd.choice([0, 15, 30, 60, 120]) * 1000000
            rows.append((dev, t, seq, plat, plon))
            seq += 1
    return rows


@pytest.mark.parametrize("rows_per_bucket", [1000000, 50, 7, 2])
def test_stops_match_a_sequential_scan(spark, rows_per_bucket):
    rows = synthetic_track()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [(d, epoch + dt.timedelta(microseconds=t), epoch, 0, s, 0, lat, lon)
            for d, t, s, lat, lon in rows]
    valid = spark.createDataFrame(
        data, "deviceid int, event_time timestamp, arrived_at timestamp, part int, "
              "msg_offset long, pos int, latitude double, longitude double")
    stops = stop_points(valid, rows_per_bucket=rows_per_bucket).select(
        "deviceid", F.unix_micros("start_time"), F.unix_micros("end_time"),
        "latitude", "longitude", "readings")
    got = sorted(tuple(r) for r in stops.collect())
    expected = brute_force(rows)
    assert len(expected) > 3
    assert got == expected


def test_devices_of_one_bucket_are_scanned_together():
    """Two devices' readings mixed in one group: one stays put for an hour, the other moves on each time."""
    minute = 60_000_000
    rows = [(d, 3, None, None, 50.0 + d * i, 4.0, i * 20 * minute, i, 0, i, 0) for i in range(4) for d in (0, 1)]
    found = stops._scan_devices(pd.DataFrame(rows, columns=[
        "deviceid", "bucket", "a_lat", "a_lon", "latitude", "longitude", "t_us", *stops.ARRIVAL_ORDER]), 0.1, 10 * minute, 6371.0088)
    runs = found[found.kind == "exit"][["deviceid", "lat", "start_us", "last_us", "n", "at"]]
    assert runs.values.tolist() == [[0, 50.0, 0, 60 * minute, 4, 0], [1, 53.0, 60 * minute, 60 * minute, 1, 3]]
    assert found[found.kind == "summary"].n.tolist() == [4, 4] and "stop" not in set(found.kind)
