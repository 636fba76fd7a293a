"""Offsets seen by a stream: each event once over many small batches, in a state of few ranges."""

import os
import random

import numpy as np

from fleetflow.plans.tables import Tables
from fleetflow.session import new_work_dir
from fleetflow.sources import seen
from fleetflow.sources.hub import distinct_events, read_hub_stream


def test_ranges_hold_what_was_seen():
    rng = random.Random(6)
    for _ in range(200):
        ranges, known = np.zeros(0, np.int64), set()
        for _ in range(6):
            offsets = [rng.randrange(30) for _ in range(rng.randrange(12))]
            new, ranges = seen.add_offsets(ranges, np.array(offsets, np.int64))
            first = [o not in known and o not in offsets[:i] for i, o in enumerate(offsets)]
            known |= set(offsets)
            assert new.tolist() == first
            held = [o for a, b in zip(ranges[::2], ranges[1::2]) for o in range(a, b)]
            assert held == sorted(known) and (np.diff(ranges) > 0).all()


def test_each_event_once_over_many_batches(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 64)
    root, hub = new_work_dir(spark, "seen"), Tables(spark, tiny_dir).hub()
    hub.union(hub.sample(0.3, seed=1)).repartition(12).write.parquet(os.path.join(root, "log"))
    query = (distinct_events(read_hub_stream(spark, os.path.join(root, "log"), 2)).writeStream.format("parquet")
             .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "progress"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got, want = spark.read.schema(hub.schema).parquet(os.path.join(root, "out")), distinct_events(hub)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 6
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    blocks = want.selectExpr("part", "floor(msg_offset / 64)").distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == blocks
