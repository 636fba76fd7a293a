"""Exact search for the vectors of highest inner product."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved

#: Vectors in a block of candidates and of queries; a block of scores has as many entries as their product.
ROWS, QUERIES = 8192, 1024
#: The largest score; one less than the least long is left for rows that are no candidates.
MOST = 2 ** 63 - 1


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v) with floor(scale * x) of each component; without vectors that are null or hold nulls or non-finite numbers."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null").where(sound).select("vec_id", F.transform(
            "embedding", lambda x: F.rint(F.floor(x * scale).cast("double"))).alias("v"))


def blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """(block, rows) with up to about ``size`` vectors in a block, dealt by the hash of their ids and order."""
    n = max(1, -(-vectors.count() // size))
    return saved(vectors.groupBy(F.pmod(F.xxhash64(*vectors.columns[:1]), F.lit(n)).cast("int").alias("block")).agg(
        F.collect_list(F.struct(*vectors.columns)).alias("rows")), name)


def matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Ids and components of a block; shorter vectors are filled up with zeros."""
    held = rows.values
    v = held.field("v")
    sizes = np.diff(v.offsets.to_numpy())
    out = np.zeros((len(held), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = v.flatten().to_numpy(zero_copy_only=False)
    return held.field("vec_id").to_numpy(zero_copy_only=False), out, held


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where they exceed what a double holds; at most ``MOST`` either way."""
    width = min(queries.shape[1], rows.shape[1])
    a, b = queries[:, :width], rows[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -MOST, MOST).astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of highest score for each query: (query_id, rank, vec_id, score).

    Both tables have (vec_id, embedding). The score is the inner product of
    floor(scale * x) of the components; ties go to the smaller id, and a vector of the query's
    own id is no candidate. Fewer than ``k`` candidates are all returned. Vectors that
    are null or hold a null or non-finite component take no part; of vectors of
    different lengths, the components that both have count. Repeated rows are candidates of their own.
    Scores and scaled components beyond the range of a long are kept at its ends.

    1. Each pair of a block of queries and a block of rows gives a list of its k best scores.
    2. The k-th best of a query's lists is a cutoff that k candidates reach at least. It goes back to
       all pairs, which give the entries at or above it; of those at the cutoff, the k smallest ids.
    3. These few entries are ranked exactly.
    """
    rows = blocks(scaled(vectors, scale), ROWS, "vector-blocks")
    asked = saved(scaled(queries, scale).dropDuplicates(["vec_id"]), "queries")
    n_rows = rows.agg(F.collect_list("block")).first()[0]

    def against(query_blocks: DataFrame) -> DataFrame:
        """Every pair of a query block and a row block, joined by the row block's number.

        Both sides are shuffled. Their files are so much smaller than their rows that Spark would otherwise broadcast one.
        """
        return (query_blocks.select(F.col("rows").alias("queries"), F.explode(F.array(*map(F.lit, n_rows)) if n_rows else F.array().cast("array<int>")).alias("block"))
                .join(rows.hint("merge"), "block").select("queries", "rows"))

    def scores(batch):
        for left, right in zip(*batch.columns):
            ids, q, held = matrix(left)
            others, r, _ = matrix(right)
            found = products(q, r)
            yield ids, others, found, ids[:, None] != others[None, :], held

    def best(batches):
        least = np.iinfo(np.int64).min
        for batch in batches:
            for ids, others, found, valid, _ in scores(batch):
                found = np.where(valid, found, least)
                top = -np.sort(-np.partition(found, max(0, len(others) - k), 1)[:, -k:], 1)
                lists = [x[x > least].tolist() for x in top]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lists, pa.list_(pa.int64()))], ["query_id", "scores"])

    def reaching(batches):
        for batch in batches:
            for ids, others, found, valid, held in scores(batch):
                cutoff = held.field("cutoff").to_numpy(zero_copy_only=False)[:, None]
                order = np.argsort(others, kind="stable")
                tied = (valid & (found == cutoff))[:, order]
                tied &= np.cumsum(tied, 1) <= k
                wanted = valid & (found > cutoff)
                wanted[:, order] |= tied
                i, j = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(others[j]), pa.array(found[i, j])],
                                                 ["query_id", "vec_id", "score"])

    lists = against(blocks(asked, QUERIES, "query-blocks")).mapInArrow(best, "query_id long, scores array<long>")
    merged = lists.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("scores")), asc=False).alias("s"))
    cutoffs = merged.select(F.col("query_id").alias("vec_id"), F.coalesce(F.get("s", F.lit(k - 1)), F.lit(-2 ** 63 + 1)).alias("cutoff"))
    entries = against(blocks(asked.join(cutoffs.hint("merge"), "vec_id"), QUERIES, "cutoff-blocks")).mapInArrow(
        reaching, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
