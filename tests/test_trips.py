"""Trips between stops against a direct sequential scan, in ranges of different sizes."""

import pytest
from pyspark.sql import functions as F

from fleetflow.operators.trips import device_trips
from test_stops import DWELL_US, RADIUS_KM, haversine, synthetic_track


def direct_trips(rows):
    """rows: (deviceid, t_us, seq, lat, lon); order by event time, then seq."""
    out = []
    for dev in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        runs, stops = [], []
        for i, (_, t, _, lat, lon) in enumerate(ordered):
            if runs and haversine(*ordered[runs[-1][0]][3:], lat, lon) <= RADIUS_KM:
                runs[-1][1] = i
            else:
                runs.append([i, i])
        stops = [(a, b) for a, b in runs if ordered[b][1] - ordered[a][1] >= DWELL_US]
        for (a, b), (c, _) in zip(stops, stops[1:]):
            distance = sum(haversine(*ordered[i][3:], *ordered[i + 1][3:]) for i in range(b, c))
            out.append((dev, ordered[b][1], ordered[c][1], *ordered[a][3:], *ordered[c][3:], pytest.approx(distance, rel=1e-9, abs=1e-9)))
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("rows_per_bucket", [7, 1000000])
def test_trips_match_a_direct_scan(spark, rows_per_bucket):
    rows = synthetic_track()
    valid = spark.createDataFrame(rows, "deviceid int, t_us long, seq long, latitude double, longitude double").select(
        "deviceid", F.timestamp_micros("t_us").alias("event_time"), "latitude", "longitude", F.timestamp_micros("seq").alias("arrived_at"),
        F.lit(0).alias("part"), F.lit(0).cast("long").alias("msg_offset"), F.lit(0).alias("pos"))
    got = device_trips(valid, rows_per_bucket).select(
        "deviceid", F.unix_micros("start_time"), F.unix_micros("end_time"), "start_latitude", "start_longitude",
        "end_latitude", "end_longitude", "distance_km").collect()
    want = direct_trips(rows)
    assert len(want) > 10 and sorted(map(tuple, got), key=lambda r: r[:3]) == want
