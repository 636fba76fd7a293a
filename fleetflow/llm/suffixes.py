"""Removing byte strings that stand in an earlier place too, by merging sorted suffixes."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved

#: Bytes of the pieces whose hashes choose a string's anchor; a power of two.
PIECE = 64
#: Bytes of text that a task looks at together, and suffixes that it sorts into one run.
BUFFER, RUN = 1 << 17, 1 << 19
#: Leading bytes of a suffix that decide which task merges it.
LEADING = 6
PLACES = "doc_id long, first int, last int"

_MIX, _BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _inverse(x: int) -> int:
    return pow(x, -1, 1 << 64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts that have one anchor: (anchor hash, stretch hash, text, first, last).

    The anchor of a string of ``length`` bytes is the piece of it with the smallest
    hash, so equal strings have equal anchors wherever they stand. The stretch hash
    is of all bytes of the stretch's strings.
    """
    data, starts, sizes = joined(texts)
    fits = sizes >= length
    if not fits.any():
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes, factor, n = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX), _MIX, 1
    hashes ^= hashes >> np.uint64(29)
    table = hashes
    while n < PIECE:
        hashes, factor, n = hashes[:-n] * np.uint64(factor) + hashes[n:], factor * factor * 5 & (1 << 64) - 1 | 1, 2 * n
    hashes = hashes * np.uint64(_MIX)
    low = np.uint64((1 << 32) - 1)
    least, width, n = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - PIECE + 1, 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if n < width:
        least = np.minimum(least[:n - width], least[width - n:])
    anchors = (least & low).astype(np.int64)
    text = np.repeat(np.flatnonzero(fits), sizes[fits] - length + 1)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(sizes[fits] - length + 1) - (sizes[fits] - length + 1), sizes[fits] - length + 1)
    at = starts[text] + begin
    own = anchors[at]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])]))
    end = np.append(new[1:], len(own)) - 1
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table * powers)])
    back = np.cumprod(np.full(len(data), _inverse(_BASE), np.uint64))
    whole = (sums[at[end] + length] - sums[at[new]]) * back[at[new]] + (end - new).astype(np.uint64) * np.uint64(_MIX)
    return (hashes[own[new]].view(np.int64), whole.view(np.int64), text[new], begin[new], begin[end])


def buffered(rows: Iterator[tuple], size: int = BUFFER) -> Iterator[list[tuple]]:
    """Rows (doc_id, text as bytes, ...) in groups of up to ``size`` bytes, or one row."""
    held, total = [], 0
    for row in rows:
        if held and total + len(row[1]) > size:
            yield held
            held, total = [], 0
        held.append(row)
        total += len(row[1])
    if held:
        yield held


def unpacked(batches) -> Iterator[tuple]:
    """Rows (doc_id, text, ...) of Arrow batches whose texts are compressed."""
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        for doc_id, data, *rest in zip(*(x.to_pylist() for x in batch.columns)):
            yield doc_id, reader.decompress(data), *rest


def packed(texts: DataFrame) -> DataFrame:
    """(doc_id, data) with the bytes compressed, so that joins move less."""
    def run(batches):
        writer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data = [writer.compress(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    return texts.mapInArrow(run, "doc_id long, data binary")


def repeated_anchors(batches) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those whose value there is not unique."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held[0], batch])
        key = rows.column(0).to_numpy()
        same = key[1:] == key[:-1]
        again = np.concatenate([[held is not None and held[1]], same]) | np.concatenate([same, [False]])
        yield rows.slice(0, len(key) - 1).filter(pa.array(again[:-1]))
        held = rows.slice(len(key) - 1), bool(again[-1])
    if held is not None and held[1]:
        yield held[0]


def sorted_out(batches) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by (anchor, stretch, doc_id, first): repeats of an equal stretch, and stretches left to compare.

    An equal stretch seen before makes all strings of this one repeats. Different
    stretches of one anchor may share some strings; these are kept for the merge.
    """
    last = None  # the latest distinct stretch: anchor, stretch, doc_id, first, last, whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, whole, doc, first, end = (batch.column(i).to_numpy() for i in range(5))
        if last is not None:
            anchor, whole, doc, first, end = (np.concatenate([[x], y]) for x, y in zip(last, (anchor, whole, doc, first, end)))
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
        heads = np.flatnonzero(new)
        head = heads[np.cumsum(new) - 1]
        repeat = ~new & ((doc != doc[head]) | (first != first[head]))
        near = anchor[heads][1:] == anchor[heads][:-1]
        shared = np.concatenate([near, [False]]) | np.concatenate([[False], near])
        if last is not None and last[5]:
            shared[0] = False
        open_ = heads[shared]
        rows = np.concatenate([np.flatnonzero(repeat), open_])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(first[rows].astype(np.int32)), pa.array(end[rows].astype(np.int32)),
             pa.array(np.arange(len(rows)) < repeat.sum())], ["doc_id", "first", "last", "repeat"])
        k = heads[-1]
        given = bool(shared[-1]) or len(heads) == 1 and last is not None and last[5]
        last = (anchor[k], whole[k], doc[k], first[k], end[k], given)


def runs(texts: Iterator[tuple], length: int, parts: int) -> Iterator[tuple]:
    """Sorted runs of suffixes, cut to ``length`` bytes, as rows (part, shared, rest, doc_id, first).

    ``texts`` are rows (doc_id, text, places), where places are the stretches to compare. Within a run and part, each suffix is front-coded: ``shared`` counts the bytes
    that it shares with the suffix before, and ``rest`` holds the others of all suffixes. Rows without ``rest``
    are repeats found within a run.
    """
    held, total = [], 0
    for doc_id, data, places in texts:
        for place in places:
            first, last = place["first"], place["last"]
            held.append((doc_id, first, last - first + 1, data[first:last + length]))
            total += last - first + 1
        if total >= RUN:
            yield from run(held, length, parts)
            held, total = [], 0
    if held:
        yield from run(held, length, parts)


def sorted_starts(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes from ``starts`` on, and which equal the one before; ties stay in place.

    Eight bytes are compared at a time, and only among strings that were equal so far.
    """
    eight = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | data[i:len(data) - 7 + i]
    order, tied, group = np.arange(len(starts)), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, length - 8, 8), length - 8]:
        rows = order[tied]
        keys = eight[starts[rows] + at]
        new = np.lexsort((keys, group)) if at else np.argsort(keys, kind="stable")
        order[tied], keys = rows[new], keys[new]
        same = np.concatenate([[False], (keys[1:] == keys[:-1]) & (group[1:] == group[:-1])])[:len(keys)]
        several = same | np.append(same[1:], False)[:len(keys)]
        tied, group, same = tied[several], np.cumsum(~same)[several], same[several]
    equal = np.zeros(len(starts), bool)
    equal[tied] = same
    return order, equal


def run(held: list[tuple], length: int, parts: int) -> Iterator[tuple]:
    """The run of the suffixes in ``held``: rows (doc_id, first start, number of starts, bytes)."""
    held = sorted(held, key=lambda x: x[:2])
    doc, first, counts = (np.array([x[i] for x in held], np.int64) for i in range(3))
    text, begin, _ = joined([x[3] for x in held])
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(begin, counts) + inside
    order, same = sorted_starts(text, starts, length)
    doc, first = np.repeat(doc, counts)[order], (np.repeat(first, counts) + inside)[order].astype(np.int32)
    heads = np.flatnonzero(~same)[np.cumsum(~same) - 1]
    again = same & ((doc != doc[heads]) | (first != first[heads]))
    yield int(doc[0]) % parts, None, None, doc[again], first[again]
    doc, first = doc[~same], first[~same]
    data = np.lib.stride_tricks.sliding_window_view(text, length)[starts[order[~same]]]
    lead = np.zeros(len(data), np.uint64)
    for i in range(LEADING):
        lead = lead * np.uint64(257) + data[:, i]
    part = ((lead * np.uint64(_MIX)) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        own = data[rows]
        shared = np.concatenate([[0], (own[1:] != own[:-1]).argmax(1)]).astype(np.uint8 if length < 256 else np.int32)
        rest = own[np.arange(length) >= shared[:, None]]
        yield int(part[rows[0]]), shared, rest, doc[rows], first[rows]


class Run:
    """A front-coded run being read: its current suffix, place, and the bytes it shares with the latest winner."""

    __slots__ = ("number", "shared", "rest", "docs", "firsts", "at", "used", "suffix", "place", "common", "length")

    def __init__(self, number: int, shared: bytes, rest: bytes, docs: list[int], firsts: list[int], length: int):
        self.number, self.shared, self.rest, self.docs, self.firsts, self.length = number, shared, rest, docs, firsts, length
        self.at, self.used, self.suffix = -1, 0, b""
        self.step()

    def step(self) -> None:
        """Go to the next suffix. The one before was the winner, so the front code says what both share."""
        self.at += 1
        if self.at == len(self.docs):
            self.suffix = None
            self.common = -1
            return
        self.common = shared = self.shared[self.at]
        end = self.used + self.length - shared
        self.suffix = self.suffix[:shared] + self.rest[self.used:end]
        self.used = end
        self.place = (self.docs[self.at], self.firsts[self.at])


def beats(a: Run, b: Run) -> bool:
    """Whether ``a`` comes before ``b``; the loser then knows what it shares with the other.

    Both know how many bytes they share with the latest winner, which precedes both. The one that
    shares more is smaller; only when they share as many are bytes compared, and only those behind.
    """
    if a.common != b.common:
        return a.common > b.common
    if a.suffix is None:
        return True
    x, y, i = a.suffix, b.suffix, a.common
    while x[i:i + 8] == y[i:i + 8] and i < a.length:
        i += 8
    while i < a.length and x[i] == y[i]:
        i += 1
    i = min(i, a.length)
    first = a.place < b.place if i == a.length else x[i] < y[i]
    if first:
        b.common = i
    else:
        a.common = i
    return first


def merge(sources: list[Run]) -> Iterator[tuple[tuple[int, int], int]]:
    """All places in the order of their suffixes, each with the bytes its suffix shares with the one before.

    A loser tree: each inner node keeps the run that lost there, so a new suffix
    meets only the losers on its way up.
    """
    size = 1
    while size < len(sources):
        size *= 2
    empty = [Run(-1, b"", b"", [], [], 0) for _ in range(size - len(sources))]
    level, losers = [*sources, *empty], [None] * size
    for i, x in enumerate(level):
        x.number = i
        x.common = min(x.common, 0)
    node = size
    while len(level) > 1:
        node //= 2
        above = []
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            won = beats(a, b)
            above.append(a if won else b)
            losers[node + i // 2] = b if won else a
        level = above
    winner = level[0]
    while winner.suffix is not None:
        yield winner.place, winner.common
        winner.step()
        node = (winner.number + size) // 2
        while node:
            other = losers[node]
            if other.common > winner.common or other.common == winner.common and not beats(winner, other):
                losers[node], winner = winner, other
            node //= 2


def repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Starts of strings that have an equal one starting earlier, as ranges (doc_id, first, last) of bytes.

    ``docs`` has (doc_id, data); earlier is a smaller doc_id, or the same and a smaller start.

    Every string has an anchor that its bytes alone decide. Stretches of strings are
    compared by anchor first: those whose anchor is unique hold no repeats, and
    those equal to an earlier stretch are repeats as a whole. What remains, mostly at the
    edges of copied passages, is settled by a distributed merge sort: tasks sort the
    remaining suffixes into runs, the front-coded runs are exchanged, and loser trees merge
    them. A suffix that shares all its bytes with the one before it is a repeat.
    """
    def anchored(batches):
        def slices():
            """Long texts in slices that together hold every string once."""
            for batch in batches:
                for doc_id, data in zip(*(x.to_pylist() for x in batch.columns)):
                    for at in range(0, max(1, len(data) - length + 1), BUFFER):
                        yield doc_id, data[at:at + BUFFER + length - 1], at

        for group in buffered(slices()):
            ids, offsets = np.array([x[0] for x in group], np.int64), np.array([x[2] for x in group], np.int64)
            anchor, whole, text, first, last = stretches([x[1] for x in group], length)
            first, last = ((x + offsets[text]).astype(np.int32) for x in (first, last))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, whole, ids[text], first, last)],
                                             ["anchor", "whole", "doc_id", "first", "last"])

    stretch = f"anchor long, whole long, {PLACES}"
    found = saved(docs.mapInArrow(anchored, stretch).repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(repeated_anchors, stretch).sortWithinPartitions("anchor", "whole", "doc_id", "first")
                  .mapInArrow(sorted_out, f"{PLACES}, repeat boolean"), "suffix-stretches")
    places = found.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = "part int, shared binary, rest binary, docs array<long>, firsts array<int>"
    names = ["part", "shared", "rest", "docs", "firsts"]

    def coded_runs(batches):
        for part, shared, rest, ids, firsts in runs(unpacked(batches), length, parts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([None if shared is None else shared.tobytes()], pa.binary()),
                 pa.array([None if rest is None else rest.tobytes()], pa.binary()),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([firsts], pa.list_(pa.int32()))], names)

    def merged(batches):
        waiting: dict[int, list[Run]] = {}
        for batch in batches:
            for part, shared, rest, ids, firsts in zip(*(x.to_pylist() for x in batch.columns)):
                if rest is None:
                    yield ranges(np.array(ids, np.int64), np.array(firsts, np.int32))
                    continue
                codes = shared if length < 256 else np.frombuffer(shared, np.int32).tolist()
                waiting.setdefault(part, []).append(Run(0, codes, rest, ids, firsts, length))
        for sources in waiting.values():
            ids, firsts, head = [], [], None
            for place, common in merge(sources):
                if common < length:
                    head = place
                elif place != head:
                    ids.append(place[0])
                    firsts.append(place[1])
            yield ranges(np.array(ids, np.int64), np.array(firsts, np.int32))

    # Saved, so that the exchanged runs are deleted before texts are shuffled again.
    across = saved(packed(docs).join(places, "doc_id").select("doc_id", "data", "places").mapInArrow(coded_runs, coded)
                   .repartition("part").mapInArrow(merged, PLACES), "suffix-repeats")
    return found.where("repeat").select("doc_id", "first", "last").union(across)


def ranges(docs: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """Single places as ranges (doc_id, first, last)."""
    order = np.lexsort((firsts, docs))
    docs, firsts = docs[order], firsts[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(docs)), bool), (docs[1:] != docs[:-1]) | (firsts[1:] != firsts[:-1] + 1)]))
    ends = np.append(new[1:], len(docs))[:len(new)] - 1
    return pa.RecordBatch.from_arrays([pa.array(docs[new]), pa.array(firsts[new]), pa.array(firsts[ends])], ["doc_id", "first", "last"])


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What stays of every row of ``docs`` without strings of ``length`` bytes that also start earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept, the remaining
    bytes. Texts count as UTF-8, null as empty; matches never cross documents, may
    overlap, and are judged on the whole input. Rows that share an id are no earlier than each
    other, and each loses what any of them repeats; rows with a null id stay whole and make nothing a repeat.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data"))
    covered = repeats(texts.where("doc_id is not null"), length).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("places"))

    def cut(batches):
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            out, places = [], batch.column(2)
            first, last = (x.to_numpy(zero_copy_only=False) for x in (places.values.field(0), places.values.field(1)))
            ends = places.offsets.to_numpy()
            for k, (doc_id, data) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                data = np.frombuffer(reader.decompress(data), np.uint8)
                kept, spans = data, 0
                if ends[k + 1] > ends[k]:
                    own = slice(ends[k], ends[k + 1])
                    inside = last[own] + length <= len(data)
                    change = np.bincount(first[own][inside], minlength=len(data) + 1).astype(np.int32)
                    change -= np.bincount(last[own][inside] + length, minlength=len(data) + 1).astype(np.int32)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = data[~gone]
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                kept = kept.tobytes()
                out.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out) if out else [[]] * 6, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return packed(texts).join(covered, "doc_id", "left").select("doc_id", "data", "places").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
