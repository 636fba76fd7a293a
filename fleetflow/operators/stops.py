"""Stop detection split by event-time bucket, exact across bucket boundaries.

The rule is sequential: per device, in event-time order, the first reading is an
anchor; following readings within ``radius`` of the anchor join its run; the
first reading farther away becomes the next anchor. A run lasting at least
``min_dwell`` is a stop.

A device's readings are cut into (device, bucket) groups so that no task holds
a device's whole history. Each group is scanned once from a fresh start (its
first reading as anchor). Where a run crosses a bucket boundary, the true scan
of the next bucket can differ from the fresh one only until its first reading
far from the entering anchor; from there on both are the same scan. A small
per-device walk over one summary row per bucket stitches the buckets together:

* first reading far from the entering anchor: the fresh scan is exact;
* every reading provably within the radius (by the triangle inequality on the
  distance from the bucket's first reading): the entering run just grows;
* otherwise the bucket is rescanned with that entering anchor. Likely entering
  anchors are rescanned with the first pass; any other is requested by the walk
  and rescanned in a further round, until no device needs one.

A first pass hands a bucket's groups to Python together, since a fleet has many devices of few
readings; its size is bounded by the bucket size. Only devices that reach over several
buckets are walked. The per-round inputs are written tables under the session's
work folder, so lineage stays short.
"""

import os
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.geo import EARTH_RADIUS_KM
from fleetflow.operators.sequence import RANGE, ranged
from fleetflow.session import new_work_dir, saved

ARRIVAL_ORDER = ["arrived_at", "part", "msg_offset", "pos"]

SCAN_SCHEMA = ("deviceid int, bucket long, a_lat double, a_lon double, kind string, "
               "lat double, lon double, start_us long, last_us long, n long, flag boolean, "
               "d1 double, at long")

#: A stop's first reading is number ``at`` (from 0) of its device in ``bucket``, its last one number ``last_at`` in ``last_bucket``.
WALK_SCHEMA = ("kind string, deviceid int, bucket long, lat double, lon double, "
               "start_us long, last_us long, n long, at long, last_bucket long, last_at long")
WALK_COLUMNS = ["kind", "deviceid", "bucket", "lat", "lon", "start_us", "last_us", "n", "at", "last_bucket", "last_at"]


def _dist(lat0, lon0, lat, lon, earth_km):
    p0, p = np.radians(lat0), np.radians(lat)
    a = (np.sin((p - p0) / 2) ** 2
         + np.cos(p0) * np.cos(p) * np.sin(np.radians(lon - lon0) / 2) ** 2)
    return 2 * earth_km * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _first_far(alat, alon, lat, lon, i, end, radius, earth_km):
    """First index in [i, end) farther than ``radius`` from the anchor, or ``end``.

    Looks ahead in growing windows, so long runs cost few vectorised calls.
    """
    step = 8
    while i < end:
        j = min(end, i + step)
        far = np.nonzero(_dist(alat, alon, lat[i:j], lon[i:j], earth_km) > radius)[0]
        if len(far):
            return i + int(far[0])
        i = j
        step *= 2
    return end


class _GroupScan:
    """Scan state of one (device, bucket, entering anchor) group."""

    def __init__(self, key, entering):
        self.key = key
        self.entering = entering          # (lat, lon) or None for a fresh scan
        self.in_head = entering is not None
        self.head_n, self.head_last = 0, None
        self.found = False
        self.run = None                   # [lat, lon, start_us, last_us, n, at]
        self.first = None                 # (lat, lon, t) of the group's first reading
        self.count, self.last_t, self.d1 = 0, None, 0.0
        self.rows = []

    def feed(self, lat, lon, t, radius, dwell, earth_km):
        n = len(t)
        if n == 0:
            return
        if self.first is None:
            self.first = (float(lat[0]), float(lon[0]), int(t[0]))
        before = self.count
        self.count += n
        self.last_t = int(t[-1])
        self.d1 = max(self.d1, float(np.max(_dist(self.first[0], self.first[1], lat, lon, earth_km))))
        # Readings whose next one is near; between them every reading is a run of its own, which is no stop.
        near = np.flatnonzero(_dist(lat[:-1], lon[:-1], lat[1:], lon[1:], earth_km) <= radius) if dwell > 0 else None

        def begin(j):
            """Make reading ``j`` the anchor, or the first after it that can have company; return the place after it."""
            if near is not None:
                k = np.searchsorted(near, j)
                j = int(near[k]) if k < len(near) else n - 1
            self.run = [float(lat[j]), float(lon[j]), int(t[j]), int(t[j]), 1, before + j]
            return j + 1

        i = 0
        while i < n:
            if self.in_head:
                j = _first_far(self.entering[0], self.entering[1], lat, lon, i, n, radius, earth_km)
                self.head_n += j - i
                if j > i:
                    self.head_last = int(t[j - 1])
                if j < n:
                    self.in_head, self.found = False, True
                    i = begin(j)
                else:
                    i = j
            elif self.run is None:
                i = begin(i)
            else:
                j = _first_far(self.run[0], self.run[1], lat, lon, i, n, radius, earth_km)
                if j > i:
                    self.run[4] += j - i
                    self.run[3] = int(t[j - 1])
                if j < n:
                    self._close(dwell)
                    i = begin(j)
                else:
                    i = j

    def _close(self, dwell):
        r = self.run
        if r[3] - r[2] >= dwell:
            self.rows.append(self._row("stop", *r[:5], at=r[5]))

    def _row(self, kind, lat, lon, start, last, n, flag=None, d1=None, at=None):
        dev, bucket, alat, alon = self.key
        return (dev, bucket, alat, alon, kind, lat, lon, start, last, n, flag, d1, at)

    def finish(self):
        if self.entering is None:
            f = self.first
            self.rows.append(self._row("summary", f[0], f[1], f[2], self.last_t, self.count,
                                       None, self.d1))
        else:
            self.rows.append(self._row("head", None, None, None, self.head_last, self.head_n,
                                       self.found))
        if self.run is not None:
            r = self.run
            self.rows.append(self._row("exit", *r[:5], at=r[5]))
        return self.rows


def _walk(pdf, radius, dwell, earth_km):
    """Stitch one device's buckets in order; emit its stops, or the rescans it needs.

    While every needed rescan is at hand the walk is exact. Past a bucket whose
    rescan is missing, the entering anchor is one of a few candidates (the run
    carried through, or the anchor the bucket's scan ends on); the walk follows
    all of them and requests every rescan any of them needs, so one more round
    usually settles the device.
    """
    dev = int(pdf["deviceid"].iloc[0])
    cols = {c: pdf[c].to_numpy() for c in
            ("bucket", "a_lat", "a_lon", "kind", "lat", "lon", "start_us", "last_us", "n", "flag", "d1", "at")}
    summary, spec_stops, spec_exit, rescans = {}, {}, {}, {}
    for i in range(len(pdf)):
        b, kind = int(cols["bucket"][i]), cols["kind"][i]
        fresh = cols["a_lat"][i] is None or cols["a_lat"][i] != cols["a_lat"][i]
        row = (float(cols["lat"][i]) if cols["lat"][i] is not None else None,
               float(cols["lon"][i]) if cols["lon"][i] is not None else None,
               cols["start_us"][i], cols["last_us"][i], cols["n"][i], b, cols["at"][i])
        if fresh:
            if kind == "summary":
                summary[b] = (row[0], row[1], int(row[3]), int(row[4]), float(cols["d1"][i]))
            elif kind == "stop":
                spec_stops.setdefault(b, []).append(row)
            elif kind == "exit":
                spec_exit[b] = row
        else:
            key = (b, float(cols["a_lat"][i]), float(cols["a_lon"][i]))
            entry = rescans.setdefault(key, {"stops": [], "exit": None, "head": None})
            if kind == "head":
                entry["head"] = (int(row[4]), row[3], bool(cols["flag"][i]))
            elif kind == "stop":
                entry["stops"].append(row)
            else:
                entry["exit"] = row
    out = []

    def as_run(row):
        """A run as found by a scan of one bucket, so that it ends in the bucket it starts in."""
        if row is None:
            return None
        n, b, at = int(row[4]), row[5], int(row[6])
        return [row[0], row[1], int(row[2]), int(row[3]), n, b, at, b, at + n - 1]

    def close(run):
        if run is not None and run[3] - run[2] >= dwell:
            out.append(("stop", dev, run[5], *run[:5], run[6], run[7], run[8]))

    def emit(rows):
        for r in rows:
            r = as_run(r)
            out.append(("stop", dev, r[5], *r[:5], r[6], r[7], r[8]))

    buckets = sorted(summary)
    run, needs, k = None, [], 0
    # Exact walk while every rescan is at hand.
    while k < len(buckets):
        b = buckets[k]
        f_lat, f_lon, last_us, count, d1 = summary[b]
        d = float(_dist(run[0], run[1], f_lat, f_lon, earth_km)) if run is not None else None
        if run is None or d > radius:
            close(run)
            emit(spec_stops.get(b, []))
            run = as_run(spec_exit.get(b))
        elif d + d1 < radius - 1e-9:
            # Provably inside (with a margin for rounding; borderline buckets are rescanned).
            run[3], run[4], run[7], run[8] = last_us, run[4] + count, b, count - 1
        else:
            got = rescans.get((b, run[0], run[1]))
            if got is None:
                break
            head_n, head_last, found = got["head"]
            if head_n > 0:
                run[3], run[4], run[7], run[8] = int(head_last), run[4] + head_n, b, head_n - 1
            if found:
                close(run)
                emit(got["stops"])
                run = as_run(got["exit"])
        k += 1
    if k == len(buckets):
        close(run)
        return pd.DataFrame(out, columns=WALK_COLUMNS)
    # Follow every candidate entering anchor past the first missing rescan.
    candidates = {(run[0], run[1])}
    for b in buckets[k:]:
        f_lat, f_lon, last_us, count, d1 = summary[b]
        exit_row = spec_exit.get(b)
        nxt = set()
        for c in candidates:
            d = float(_dist(c[0], c[1], f_lat, f_lon, earth_km))
            if d > radius:
                if exit_row is not None:
                    nxt.add((exit_row[0], exit_row[1]))
            elif d + d1 < radius - 1e-9:
                nxt.add(c)
            else:
                got = rescans.get((b, c[0], c[1]))
                if got is None:
                    needs.append(("need", dev, b, c[0], c[1], *[None] * 6))
                    nxt.add(c)
                    if exit_row is not None:
                        nxt.add((exit_row[0], exit_row[1]))
                elif got["head"][2]:
                    if got["exit"] is not None:
                        nxt.add((got["exit"][0], got["exit"][1]))
                else:
                    nxt.add(c)
        candidates = nxt
    return pd.DataFrame(needs, columns=WALK_COLUMNS)


def _scan_devices(pdf, radius, dwell, earth_km):
    """Scan each device's readings of one bucket, all with the same entering anchor or none, in event order."""
    pdf = pdf.sort_values(["deviceid", "t_us", *ARRIVAL_ORDER], kind="mergesort")
    first = pdf.iloc[0]
    a = (None, None) if pd.isna(first["a_lat"]) else (float(first["a_lat"]), float(first["a_lon"]))
    bucket, devices = int(first["bucket"]), pdf["deviceid"].to_numpy()
    lat, lon = (pdf[c].to_numpy(dtype=float) for c in ("latitude", "longitude"))
    t, rows = pdf["t_us"].to_numpy(dtype=np.int64), []
    cuts = [0, *(np.flatnonzero(devices[1:] != devices[:-1]) + 1).tolist(), len(devices)]
    for i, j in zip(cuts, cuts[1:]):
        group = _GroupScan((int(devices[i]), bucket, *a), None if a[0] is None else a)
        group.feed(lat[i:j], lon[i:j], t[i:j], radius, dwell, earth_km)
        rows += group.finish()
    return pd.DataFrame(rows, columns=["deviceid", "bucket", "a_lat", "a_lon", "kind",
                                       "lat", "lon", "start_us", "last_us", "n",
                                       "flag", "d1", "at"])


def _scan_groups(points: DataFrame, keys, radius, dwell, earth_km) -> DataFrame:
    """Scan every group of ``keys``, which hold the bucket. Grouping hands each task whole groups whatever the plan
    around it (adaptive execution may split large partitions of a join, never a
    group); a group holds at most one bucket, about ``rows_per_bucket`` readings."""
    cols = ["deviceid", "bucket", "a_lat", "a_lon", "latitude", "longitude", "t_us", *ARRIVAL_ORDER]
    return (points.select(*cols).groupBy(*keys)
            .applyInPandas(lambda pdf: _scan_devices(pdf, radius, dwell, earth_km), SCAN_SCHEMA))


def stop_points(valid: DataFrame, radius_km: float = 0.1, min_dwell_minutes: float = 10.0,
                rows_per_bucket: int = 1000000, partitions: int = None,
                max_rounds: int = 10000) -> DataFrame:
    """Stops of every device: deviceid, start_time, end_time, anchor latitude and
    longitude, readings."""
    stops, _ = find_stops(valid, radius_km, min_dwell_minutes, rows_per_bucket, partitions, max_rounds)
    return stops.select("deviceid", F.timestamp_micros("start_us").alias("start_time"),
                        F.timestamp_micros("last_us").alias("end_time"),
                        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                        F.col("n").alias("readings"))


def find_stops(valid: DataFrame, radius_km: float = 0.1, min_dwell_minutes: float = 10.0,
               rows_per_bucket: int = 1000000, partitions: int = None,
               max_rounds: int = 10000) -> tuple[DataFrame, DataFrame]:
    """The stops with their places among the readings (see WALK_SCHEMA), and the readings in their buckets.

    All readings, sorted by device and event time, are cut into even ranges of at most
    about ``rows_per_bucket`` readings. A group is one device's part of a range, so no
    group is larger, however a device's readings lie in time, and most devices are one group.
    """
    spark = valid.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dwell = int(min_dwell_minutes * 60 * 1000000)
    earth = EARTH_RADIUS_KM
    # Ship the scans with the tasks by value, so executors need no installed copy
    # of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    work = new_work_dir(spark, "stop-points")

    base = saved(valid.select("deviceid", "latitude", "longitude",
                              F.unix_micros("event_time").alias("t_us"), *ARRIVAL_ORDER), "stop-readings")
    ranges = max(n, -(-base.count() // rows_per_bucket))
    points = ranged(base, "deviceid", ["t_us", *ARRIVAL_ORDER], ranges).withColumnRenamed(RANGE, "bucket")

    fresh = points.select("*", F.lit(None).cast("double").alias("a_lat"),
                          F.lit(None).cast("double").alias("a_lon"))
    results_path = os.path.join(work, "scans")
    _scan_groups(fresh, ["bucket"], radius_km, dwell, earth).write.parquet(results_path)
    scans = spark.read.schema(SCAN_SCHEMA).parquet(results_path)

    # The fresh scan of a device that lies in one bucket is exact, and its last run ends there.
    stops_path = os.path.join(work, "stops")
    pending = saved(scans.where("kind = 'summary'").groupBy("deviceid").count().where("count > 1").select("deviceid"), "devices-of-several-buckets")
    (scans.where((F.col("kind") == "stop") | (F.col("kind") == "exit") & (F.col("last_us") - F.col("start_us") >= dwell))
     .join(pending, "deviceid", "left_anti")
     .select(F.lit("stop").alias("kind"), "deviceid", "bucket", "lat", "lon", "start_us", "last_us", "n", "at",
             F.col("bucket").alias("last_bucket"), (F.col("at") + F.col("n") - 1).alias("last_at"))
     .write.parquet(stops_path))
    scans = saved(scans.join(pending, "deviceid", "left_semi"), "scans-to-walk")

    # Likely entering anchor of each bucket: the fresh exit of the bucket before.
    per_bucket = (scans.where(F.col("kind") == "summary")
                  .select("deviceid", "bucket", F.col("lat").alias("f_lat"),
                          F.col("lon").alias("f_lon"), "d1")
                  .join(scans.where(F.col("kind") == "exit")
                        .select("deviceid", "bucket", F.col("lat").alias("e_lat"),
                                F.col("lon").alias("e_lon")), ["deviceid", "bucket"], "left"))
    w = Window.partitionBy("deviceid").orderBy("bucket")
    guess = per_bucket.select("deviceid", "bucket", "f_lat", "f_lon", "d1",
                              F.lag("e_lat").over(w).alias("a_lat"),
                              F.lag("e_lon").over(w).alias("a_lon"))
    from fleetflow.functions.geo import haversine_km
    d = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("f_lat"), F.col("f_lon"), earth)
    requests = (guess.where(F.col("a_lat").isNotNull() & (d <= radius_km)
                            & (d + F.col("d1") > radius_km))
                .select("deviceid", "bucket", "a_lat", "a_lon"))

    for round_no in range(max_rounds):
        if requests is not None:
            rescan = points.join(requests, ["deviceid", "bucket"], "inner")
            _scan_groups(rescan, ["deviceid", "bucket", "a_lat", "a_lon"], radius_km, dwell, earth).write.mode("append").parquet(results_path)
            scans = spark.read.schema(SCAN_SCHEMA).parquet(results_path)
        todo = scans.join(pending, "deviceid", "left_semi")
        walked_path = os.path.join(work, f"walk-{round_no}")
        (todo.groupBy("deviceid")
         .applyInPandas(lambda pdf: _walk(pdf, radius_km, dwell, earth), WALK_SCHEMA)
         .write.parquet(walked_path))
        walked = spark.read.parquet(walked_path)
        needs = walked.where(F.col("kind") == "need")
        walked.where(F.col("kind") == "stop").write.mode("append").parquet(stops_path)
        if needs.limit(1).count() == 0:
            break
        requests = needs.select("deviceid", "bucket", F.col("lat").alias("a_lat"),
                                F.col("lon").alias("a_lon"))
        pending = needs.select("deviceid")
    else:
        raise RuntimeError("stop detection did not settle; raise max_rounds")

    return spark.read.schema(WALK_SCHEMA).parquet(stops_path), points
