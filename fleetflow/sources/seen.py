"""Deduplication of a stream by the offsets seen so far, kept as ranges.

Offsets of a partition are handed out without gaps, so what has been seen soon forms few
ranges, however long the stream runs. A partition is cut into blocks of offsets: each block is a
small state of its own, and a busy partition is spread over tasks.
"""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets in a block. A finished block is a single range.
BLOCK = 1 << 14


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``offsets`` are new (the first of equal ones), and the ranges with them.

    ``ranges`` are starts and ends (exclusive) in turn, ascending and apart.
    """
    # An offset lies in a range if an odd number of bounds is at or below it.
    unseen = np.searchsorted(ranges, offsets, side="right") % 2 == 0
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    new = np.sort(offsets[unseen & first])
    # Where a range or an offset ends as the next begins, both bounds go.
    bounds, times = np.unique(np.concatenate([ranges, new, new + 1]), return_counts=True)
    return unseen & first, bounds[times % 2 == 1]


def first_deliveries(events: DataFrame) -> DataFrame:
    """The stream ``events`` with each (part, msg_offset) once; columns stay as they are."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    columns = events.columns

    def keep_new(key, frames, state):
        ranges = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
        for frame in frames:
            new, ranges = add_offsets(ranges, frame["msg_offset"].to_numpy(np.int64))
            yield frame.loc[new, columns]
        state.update((ranges.tobytes(),))

    blocks = events.withColumn("_block", F.floor(F.col("msg_offset") / BLOCK))
    return blocks.groupBy("part", "_block").applyInPandasWithState(keep_new, events.schema, "ranges binary", "append", "NoTimeout")
