"""Near-duplicate detection by 64-bit similarity fingerprints of word shingles."""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.components import connected_components
from fleetflow.llm.tables import id_and_text, pieces, saved

SEED = 42
#: Shingles whose bits are counted at a time; bounds the memory of one long text.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle. A bit is set if it is set in over half
    of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = hashes[start:start + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; other columns are ignored."""
    def run(batches):
        for batch in pieces(batches):
            bits = [fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, bits long")


def byte_masks(shared: int) -> list[int]:
    """Signed masks that keep ``shared`` of the 8 bytes of a fingerprint, one for each choice."""
    return [int(np.uint64(sum(0xFF << 8 * i for i in kept)).astype(np.int64)) for kept in combinations(range(8), shared)]


def reachable(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (as index pairs) that join all of ``bits`` reachable in steps of ``max_bits``; at most one per value.

    Each value looks only at those not yet reached. When there are many of
    them, it instead looks up every value within ``max_bits`` of its own, so the
    work for a value stays bounded however many share a posting list.
    """
    links, rest = [], np.arange(len(bits))
    near = None
    while len(rest):
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            if len(rest) > 1 << 14:
                if near is None:
                    free = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits ^ bits[0]).reshape(1).view(np.uint8), bitorder="little"))
                    near = np.array([sum(1 << int(b) for b in flip) for n in range(1, max_bits + 1)
                                     for flip in combinations(free, n)], np.uint64)
                    order = np.argsort(bits)
                    ranked = bits[order]
                    waiting = np.ones(len(bits), bool)
                waiting[:] = False
                waiting[rest] = True
                wanted = near ^ bits[at]
                place = np.minimum(np.searchsorted(ranked, wanted), len(bits) - 1)
                found = order[place[ranked[place] == wanted]]
                found = found[waiting[found]]
                waiting[found] = False
                rest = rest[waiting[rest]]
            else:
                close = np.bitwise_count(bits[rest] ^ bits[at]) <= max_bits
                found, rest = rest[close], rest[~close]
            links += [(at, int(x)) for x in found]
            frontier += found.tolist()
    return links


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits`` (1 to 3) bits.

    ``prints`` has one row (id, bits) per distinct fingerprint. Every pair within
    the limit is joined by a chain of links; not every such pair is listed.

    Two fingerprints that differ in d bits share at least 8 - d of their 8
    bytes in place. So each fingerprint enters one posting list for each choice
    of that many positional bytes: any pair reaching the guaranteed count meets in a
    list, and no pair below it does. Pairs that meet are verified by their exact
    distance. A list holds distinct values of the remaining bytes alone, so its
    length is bounded at any input size.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    masks = byte_masks(8 - max_bits)
    posted = prints.select("id", "bits", F.posexplode(F.array(*map(F.lit, masks))).alias("list", "mask")).select(
        "id", "bits", F.col("list").cast("short"), F.col("bits").bitwiseAND(F.col("mask")).alias("kept"))
    keep = np.array(masks, np.int64)

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            kept = held[1] & keep[held[2]]
            last = np.flatnonzero((kept != kept[-1]) | (held[2] != held[2][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield from linked(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None:
            yield from linked(*held)

    def linked(ids, bits, lists):
        """Neighbours in a sorted list are joined first; only lists that this leaves in parts need a search."""
        kept = bits & keep[lists]
        same = (lists[1:] == lists[:-1]) & (kept[1:] == kept[:-1])
        close = same & (np.bitwise_count((bits[1:] ^ bits[:-1]).view(np.uint64)) <= max_bits)
        left, right = [ids[:-1][close]], [ids[1:][close]]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        ends = np.append(starts[1:], len(ids))
        apart = np.concatenate([[0], np.cumsum(same & ~close)])
        for k in np.flatnonzero((ends - starts > 2) & (apart[ends - 1] > apart[starts])):
            own = slice(int(starts[k]), int(ends[k]))
            found = np.array(reachable(bits[own].view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            left.append(ids[own][found[:, 0]])
            right.append(ids[own][found[:, 1]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return (posted.repartition("list", "kept").sortWithinPartitions("list", "kept", "bits")
            .select("id", "bits", "list").mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, a document's own
    included. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. Repeated rows each give a row. A row with a null id joins the
    component of its fingerprint, but makes no links; it is null if nothing else
    has that fingerprint. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.where("id is not null"), max_bits))
    classes = distinct.join(roots, distinct.id == roots.node, "left").select(
        "bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the near-duplicates of a document of smaller id; columns stay as they are.

    Rows with a null id stay. Rows that repeat the id of a kept document stay.
    """
    dropped = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
