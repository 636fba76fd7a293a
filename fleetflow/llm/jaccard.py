"""Joining documents whose sets of word shingles overlap, in regions of a metric space.

The Jaccard distance (one less the overlap) obeys the triangle inequality, which
says much within a neighbourhood and nothing between documents that share no
shingle: all of those are at distance 1. So pivots are chosen where documents
can be close at all, among those that share one of their rarest shingles.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.components import connected_components
from fleetflow.llm.tables import id_and_text, pieces, saved

#: Shingles that a task gathers before it deals them out, and that one region or part of it holds at most.
GATHERED, HELD = 1 << 20, 1 << 21
#: Pairs of sets and of their entries that a task counts at a time.
CELLS = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; a text of fewer words is one shingle.

    A-Z are lower-cased, and words end at ASCII white space.
    """
    own = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))
    width = min(words, len(own))
    if not width:
        return hashes
    out = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[i:i + len(out)]
    out = (out ^ (out >> np.uint64(32))) * MIX
    return np.unique(out ^ (out >> np.uint64(29)))


def needed(size, share: float):
    """How many shingles of a set of ``size`` a set that is close enough has at least."""
    return np.ceil(np.asarray(size) * share - 1e-9).astype(np.int64)


def gathered(batches, words: int):
    """Ids and shingles of many documents at a time: (ids, sizes, hashes)."""
    ids, sets, held = [], [], 0
    for batch in pieces(batches):
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            sets.append(shingles(text.as_py(), words))
            held += len(sets[-1])
            if held >= GATHERED:
                yield np.array(ids), np.array([len(x) for x in sets]), np.concatenate(sets)
                ids, sets, held = [], [], 0
    if ids:
        yield np.array(ids), np.array([len(x) for x in sets]), np.concatenate(sets)


def parts_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits equal ranges of hashes starts in sorted ``hashes``, and the end."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(hashes, starts), len(hashes))


def shared_shingles(texts: DataFrame, words: int, bits: int) -> DataFrame:
    """Shingles that several documents hold: (part, hashes, counts), packed by range of hashes, and the number of all (total).

    Tasks count their own documents first, so a common shingle is sent once by each.
    """
    def count(batches):
        for _, _, hashes in gathered(batches, words):
            hashes, counts = np.unique(hashes, return_counts=True)
            at = parts_of(hashes, bits)
            for start in range(0, 1 << bits, 256):
                some = range(start, min(start + 256, 1 << bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int32()), pa.array([hashes[at[p]:at[p + 1]].tobytes() for p in some]),
                     pa.array([counts[at[p]:at[p + 1]].tobytes() for p in some])], ["part", "hashes", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(rows.column(i).to_pylist()), t) for i, t in ((1, np.uint64), (2, np.int64)))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
        totals = np.add.reduceat(counts, first) if len(first) else counts
        many = totals > 1
        return pa.table([pa.array([rows.column(0)[0].as_py()], pa.int32()), pa.array([hashes[first][many].tobytes()]),
                         pa.array([totals[many].tobytes()]), pa.array([int(counts.sum())])], ["part", "hashes", "counts", "total"])

    schema = "part int, hashes binary, counts binary"
    return saved(texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema + ", total long"), "shared-shingles")


def commonest(shared: DataFrame, above: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the shingles in more than ``above`` documents."""
    def run(batches):
        for batch in batches:
            for h, c in zip(*(batch.column(i).to_pylist() for i in (1, 2))):
                hashes, counts = np.frombuffer(h, np.int64), np.frombuffer(c, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[counts > above]), pa.array(counts[counts > above])], ["h", "n"])

    rows = shared.mapInArrow(run, "h long, n long").toPandas()
    hashes = rows.h.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows.n.to_numpy(np.int64)[order]


PACKED = "part int, block long, hashes binary, docs binary, counts binary, ids binary, sizes binary, keys binary"


def rare_shingles(texts: DataFrame, shared: DataFrame, words: int, bits: int, share: float) -> DataFrame:
    """(doc_id, size, key, shingle): each document's rarest shingles, as many as any close document must share one of.

    A row without a shingle gives each document's key, which equal sets share (null for empty ones).

    Documents of overlap ``share`` have a shingle in common among the first
    size - needed + 1 of each, whatever order all of them follow. Here it is the
    order of rising counts, so that common passages come last. Shingles of one
    document alone count, but are not returned.

    Counts are looked up by ranges of hashes. The few shingles that hold more than an
    eighth of an average range each (at most eight for each range) are known to all tasks beforehand.
    """
    hot, hot_counts = commonest(shared, (shared.agg(F.sum("total")).first()[0] or 0) >> bits + 3)

    def deal(batches):
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32
        for ids, sizes, hashes in gathered(batches, words):
            docs = np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
            at = np.searchsorted(hot, hashes)
            known = hot[np.minimum(at, len(hot) - 1)] == hashes if len(hot) else np.zeros(len(hashes), bool)
            header = [[block & (1 << bits) - 1], [block], [hashes[known].tobytes()], [docs[known].tobytes()],
                      [hot_counts[at[known]].tobytes()], [ids.astype(np.int64).tobytes()], [sizes.astype(np.int64).tobytes()],
                      [b"".join(xxhash.xxh3_128_digest(x.tobytes()) for x in np.split(hashes, np.cumsum(sizes)[:-1]))]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(header, types)], names)
            order = np.argsort((hashes[~known] >> np.uint64(64 - bits)).astype(np.uint32), kind="stable")
            hashes, docs = hashes[~known][order], docs[~known][order]
            at = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            for start in range(0, 1 << bits, 256):
                some = range(start, min(start + 256, 1 << bits))
                rows = [some, [block] * len(some), [hashes[at[p]:at[p + 1]].tobytes() for p in some],
                        [docs[at[p]:at[p + 1]].tobytes() for p in some], *[[None] * len(some)] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, types)], names)
            block += 1

    types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
    names = ["part", "block", "hashes", "docs", "counts", "ids", "sizes", "keys"]

    def look_up(batches):
        part = None
        for batch in batches:
            for p, block, h, d, c, ids, sizes, keys in zip(*(x.to_pylist() for x in batch.columns)):
                hashes = np.frombuffer(h, np.uint64)
                if block < 0:
                    part, known, counts = p, hashes, np.frombuffer(c, np.int64)
                    continue
                if ids is None:
                    if part != p or not len(known):
                        continue
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    found = known[at] == hashes
                    h, c = hashes[found].tobytes(), counts[at[found]].tobytes()
                    d = np.frombuffer(d, np.uint32)[found].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((p, block, h, d, c, ids, sizes, keys), types)], names)

    def choose(rows: pa.Table) -> pa.Table:
        hashes, docs, counts, ids, sizes = (
            np.frombuffer(b"".join(x for x in rows.column(i).to_pylist() if x), t)
            for i, t in ((2, np.uint64), (3, np.uint32), (4, np.int64), (5, np.int64), (6, np.int64)))
        order = np.lexsort((hashes, counts, docs))
        hashes, docs = hashes[order], docs[order]
        held = np.bincount(docs, minlength=len(ids))
        rank = np.arange(len(docs)) - np.repeat(np.cumsum(held) - held, held) + (sizes - held)[docs]
        first = rank <= (sizes - needed(sizes, share))[docs]
        keys = b"".join(x for x in rows.column(7).to_pylist() if x)
        own = [keys[16 * i:16 * i + 16] if n else None for i, n in enumerate(sizes)]
        columns = [[*ids, *ids[docs[first]]], [*sizes, *sizes[docs[first]]], [*own, *[None] * int(first.sum())],
                   [*[None] * len(ids), *hashes[first].view(np.int64)]]
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                        ["doc_id", "size", "key", "shingle"])

    known = shared.select("part", F.lit(-1).cast("long").alias("block"), "hashes", F.lit(None).cast("binary").alias("docs"), "counts",
                          *[F.lit(None).cast("binary").alias(c) for c in ("ids", "sizes", "keys")])
    looked = texts.mapInArrow(deal, PACKED).union(known).repartition("part").sortWithinPartitions("part", "block").mapInArrow(look_up, PACKED)
    return saved(looked.groupBy("block").applyInArrow(choose, "doc_id long, size long, key binary, shingle long"), "rare-shingles")


class Sets:
    """Shingle sets of some documents, to be compared with one at a time."""

    def __init__(self, packed: list[bytes]):
        self.sizes = np.array([len(x) // 8 for x in packed], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.flat = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)

    def distances(self, hashes: np.ndarray) -> np.ndarray:
        """Jaccard distance of each set from ``hashes``."""
        mark = np.zeros(len(self.known), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        mark[at[self.known[at] == hashes]] = 1
        both = np.add.reduceat(mark[self.flat], self.starts)
        return 1 - both / (self.sizes + len(hashes) - both)

    def distances_from(self, i: int) -> np.ndarray:
        return self.distances(self.known[self.flat[self.starts[i]:self.starts[i] + self.sizes[i]]])

    def overlaps(self, asking: np.ndarray, others: np.ndarray):
        """How many shingles each ``asking`` set shares with each of the ``others``: (asking, counts) for some of them at a time.

        Shingles in more than a sixteenth of the others are counted by a product of matrices, which no crowd
        of similar sets slows down; the rest through lists of the sets that hold them.
        """
        docs = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.full(len(self.sizes), -1)
        place[others] = np.arange(len(others))
        there = place[docs] >= 0
        held = np.bincount(self.flat[there], minlength=len(self.known))
        common = held > max(1, len(others) / 16)
        slot = np.cumsum(common) - 1

        def table(rows: np.ndarray) -> np.ndarray:
            at, columns = self.entries(rows)
            out = np.zeros((len(rows), int(common.sum())), np.float32)
            out[at[common[columns]], slot[columns[common[columns]]]] = 1
            return out

        holders = place[docs[there]][np.argsort(self.flat[there], kind="stable")]
        first = np.cumsum(held) - held
        listed = np.where(common, 0, held)
        work = np.cumsum(np.add.reduceat(listed[self.flat], self.starts)[asking] + len(others))
        against = table(others).T
        for rows in np.split(asking, np.flatnonzero(np.diff(work // CELLS)) + 1):
            at, columns = self.entries(rows)
            times = listed[columns]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            cells = np.repeat(at * len(others), times) + holders[np.repeat(first[columns], times) + step]
            rare = np.bincount(cells, minlength=len(rows) * len(others)).reshape(len(rows), len(others))
            yield rows, rare + (table(rows) @ against).astype(np.int64)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each shingle of some sets: the set's place in ``rows`` and the shingle's in ``known``."""
        sizes = self.sizes[rows]
        at = np.repeat(np.arange(len(rows)), sizes)
        return at, self.flat[np.arange(len(at)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)]

    def links(self, asking: np.ndarray, others: np.ndarray, reach: float, group: np.ndarray) -> list[tuple[int, int]]:
        """Links that join each ``asking`` set with all ``others`` within ``reach``, beyond what ``group`` has joined; updates it."""
        found = []
        if not len(asking) or not len(others):
            return found
        for rows, both in self.overlaps(asking, others):
            close = 1 - both / (self.sizes[rows][:, None] + self.sizes[others] - both) <= reach
            for i, near in zip(rows, close):
                near = others[near]
                for j in near[np.unique(group[near], return_index=True)[1]]:
                    if group[j] != group[i]:
                        found.append((int(i), int(j)))
                        group[group == group[j]] = group[i]
        return found


def region_links(packed: list[bytes], reach: float) -> list[tuple[int, int]]:
    """Links (as index pairs) that join all sets within ``reach`` of each other, directly or in steps.

    The first set is the pivot. Sets within reach of it are joined by that alone. Any other can only be close to
    sets whose distance from the pivot differs by no more than the reach, so it asks those of
    its own ring of distance, as wide as the reach, and of the next one inwards.
    """
    sets = Sets(packed)
    far = sets.distances_from(0)
    near, ring = far <= reach, np.floor(far / reach)
    links = [(0, int(i)) for i in np.flatnonzero(near)[1:]]
    group = np.where(near, 0, np.arange(len(packed)))
    for r in np.unique(ring[~near]):
        links += sets.links(np.flatnonzero(~near & (ring == r)), np.flatnonzero((ring == r) | (ring == r - 1)), reach, group)
    return links


LINKS = "a long, b long"


def linked(ids_a, ids_b) -> pa.Table:
    return pa.table([pa.array(ids_a, pa.int64()), pa.array(ids_b, pa.int64())], ["a", "b"])


def close_links(members: DataFrame, sets: DataFrame, share: float, held: int) -> DataFrame:
    """Links (a, b) that join all documents of overlap ``share`` or more, directly or in steps.

    ``members`` has (pivot, doc_id, size), and ``sets`` each document's shingles (doc_id, hashes).
    A region of up to ``held`` shingles is joined by one task. Of a larger one, each
    part compares its documents with the pivot. Documents within reach of the pivot are
    joined by that alone; each of the others can only be close to documents whose distance from the pivot differs
    by no more than the reach, so rings of distance as wide as the reach meet themselves and the next one inwards, part by part.
    """
    reach = 1 - share + 1e-12
    regions = members.groupBy("pivot").agg((F.sum("size") / held).cast("int").alias("more"))
    rows = members.join(regions, "pivot").join(sets, "doc_id").select("pivot", "more", "doc_id", "hashes")

    def whole(rows: pa.Table) -> pa.Table:
        ids, packed = rows.column(2).to_numpy(), rows.column(3).to_pylist()
        # In order of ids, so that a task that runs again after a loss finds the same links.
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        found = np.array(region_links([packed[i] for i in order], reach), int).reshape(-1, 2)
        return linked(ids[found[:, 0]], ids[found[:, 1]])

    small = rows.where("more = 0").repartition("pivot").groupBy("pivot").applyInArrow(whole, LINKS)
    if not regions.where("more > 0").limit(1).count():
        return small

    def from_pivot(rows: pa.Table) -> pa.Table:
        ids, packed = rows.column(2).to_numpy(), rows.column(3).to_pylist()
        centre = np.frombuffer(rows.column(4)[0].as_py(), np.uint64)
        return pa.table([rows.column(0), rows.column(1), pa.array(ids), pa.array(packed, pa.binary()), pa.array(Sets(packed).distances(centre))],
                        ["pivot", "more", "doc_id", "hashes", "distance"])

    part = F.pmod(F.xxhash64("doc_id"), F.col("more") + 1).cast("int")
    centres = sets.select(F.col("doc_id").alias("pivot"), F.col("hashes").alias("centre")).dropDuplicates(["pivot"])
    large = rows.where("more > 0").join(centres, "pivot").withColumn("part", part)
    placed = saved(large.groupBy("pivot", "part").applyInArrow(
        from_pivot, "pivot long, more int, doc_id long, hashes binary, distance double").withColumn(
        "ring", F.floor(F.col("distance") / reach).cast("int")).withColumn("part", part), "placed-documents")

    def between(rows: pa.Table) -> pa.Table:
        order = np.lexsort((rows.column(0).to_numpy(zero_copy_only=False), rows.column(1).to_numpy()))
        asks, ids = (rows.column(i).to_numpy(zero_copy_only=False)[order] for i in (0, 1))
        packed = rows.column(2).to_pylist()
        packed = [packed[i] for i in order]
        others = np.flatnonzero(~asks)
        if not asks.any() or not len(others):
            return linked([], [])
        found = np.array(Sets(packed).links(np.flatnonzero(asks), others, reach, np.arange(len(ids))), int).reshape(-1, 2)
        return linked(ids[found[:, 0]], ids[found[:, 1]])

    every = F.sequence(F.lit(0), F.col("more"))
    outside = placed.where(F.col("distance") > reach)
    asking = outside.select("pivot", "ring", F.col("part").alias("left"), F.explode(every).alias("right"), F.lit(True).alias("asks"), "doc_id", "hashes")
    wanted = outside.select("pivot", "ring", F.col("part").alias("left")).distinct()
    answering = placed.select("pivot", F.explode(F.array(*[F.col("ring") + i for i in (0, 1)])).alias("ring"), F.col("part").alias("right"),
                              F.lit(False).alias("asks"), "doc_id", "hashes").join(wanted, ["pivot", "ring"]).select(asking.columns)
    crossing = asking.union(answering).groupBy("pivot", "ring", "left", "right").applyInArrow(
        lambda rows: between(rows.select(["asks", "doc_id", "hashes"])), LINKS)
    return small.union(placed.where(F.col("distance") <= reach).select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))).union(crossing)


def similar_documents(docs: DataFrame, words: int = 4, share: float = 0.85, held: int = HELD) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents link if their sets of ``words``-word shingles overlap by ``share`` or
    more of their union; component_id is the smallest id reachable over links.

    1. Equal sets are joined at once, and one document stands for each.
    2. Documents that share one of their rarest shingles with others meet in the region of
       the first of them, the pivot. Any two that are close enough meet in some region.
    3. Each region is joined exactly (see :func:`close_links`).

    Null and blank texts have no shingles and link with nothing. Repeated rows each
    give a row. A row with a null id has the component of its copies, if any has an id, and makes no links. An
    empty table gives an empty result. Shingles are compared by 64-bit hashes.
    """
    texts = id_and_text(docs)

    def sized(batches):
        for batch in pieces(batches):
            sets = [shingles(x, words) for x in batch.column(1).to_pylist()]
            keys = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary())],
                                             ["doc_id", "n_shingles", "key"])

    bits = max(1, math.ceil(math.log2(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    named = texts.where("doc_id is not null")
    found = rare_shingles(named, shared_shingles(named, words, bits), words, bits, share)
    sizes = found.where("shingle is null").select("doc_id", F.col("size").alias("n_shingles"), "key").union(
        texts.where("doc_id is null").mapInArrow(sized, "doc_id long, n_shingles long, key binary"))
    classes = saved(sizes.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first")), "equal-sets")
    # Copies are left out here rather than from the texts, which then needn't be shuffled.
    rare = found.where("shingle is not null").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pivots = rare.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    members = saved(rare.join(pivots.drop("members"), "shingle").select("pivot", "doc_id", "size").distinct(), "regions")

    def packed(batches):
        for batch in pieces(batches):
            sets = [shingles(x, words).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "hashes"])

    sets = saved(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(packed, "doc_id long, hashes binary"), "shingle-sets")
    roots = connected_components(close_links(members, sets, share, held))
    joined = classes.join(roots, classes["first"] == roots.node, "left").select("key", F.coalesce("root", "first").alias("root"))
    return sizes.join(joined, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("root")).alias("component_id"))
