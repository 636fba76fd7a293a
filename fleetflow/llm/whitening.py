"""Whitening of vectors: their leading principal components, scaled to unit variance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved

#: Vectors in a stored block.
ROWS = 4096
LONG = 2 ** 63


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, x) with floor(scale * c) of each component c; without vectors that are null or hold null or non-finite entries."""
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(sound).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c * scale)).alias("x"))


def padded(xs: DataFrame, width: int) -> DataFrame:
    """Shorter vectors filled up with zeros."""
    return xs.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def blocks(xs: DataFrame, width: int) -> DataFrame:
    """The vectors of ``xs`` as rows (data) of up to ROWS packed vectors, which later passes read quickly."""
    def pack(batches):
        for batch in batches:
            x = matrix(batch.column(0), width)
            data = [x[i:i + ROWS].astype("<i8").tobytes() for i in range(0, len(x), ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], ["data"])

    return saved(xs.select("x").mapInArrow(pack, "data binary"), "vector-blocks")


def unpacked(batches, width: int):
    for batch in batches:
        for data in batch.column(0):
            yield np.frombuffer(data.as_buffer(), "<i8").reshape(-1, width)


def exact_sums(packed: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each component."""
    def run(batches):
        n, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for x in unpacked(batches, width):
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([n] * width), pa.array(high), pa.array(low)],
                                         ["i", "n", "high", "low"])

    sums = packed.mapInArrow(run, "i int, n long, high long, low long").groupBy("i").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).orderBy("i").collect()
    return (sums[0].n if sums else 0), [(int(r.high) << 32) + int(r.low) for r in sums]


def summed(packed: DataFrame, mean: np.ndarray, shape: tuple[int, ...], product) -> np.ndarray:
    """The sum over all blocks of ``product(centred rows)``, an array of ``shape``. Only such sums leave the tasks."""
    def run(batches):
        total = np.zeros(shape)
        for x in unpacked(batches, len(mean)):
            total += product(x - mean)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["entry", "value"])

    total = np.zeros(int(np.prod(shape)))
    for r in packed.mapInArrow(run, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value")).collect():
        total[r.entry] = r.value
    return total.reshape(shape)


def orthonormal(block: np.ndarray, against: np.ndarray, floor: float) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the columns of ``against``; directions shorter than ``floor`` count as none."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    fresh = u[:, s > floor]
    fresh = fresh - against @ (against.T @ fresh)
    return np.linalg.qr(fresh)[0]


def singular_vectors(both, width: int, k: int, tolerance: float = 1e-15) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of a tall matrix X and their right vectors, as columns.

    Golub-Kahan-Lanczos bidiagonalisation, ``k`` vectors at a time so that repeated
    singular values are all found. ``both(q)`` returns X'(Xq): one pass over the rows
    forms Xq and multiplies it back. A left vector is as long as X and is never
    stored; it is Xp for a short p, so that its inner products with later ones
    are taken from p and X'Xp. Both sides are orthogonalised against all
    vectors before. Values below the rounding error of the first are left out.
    """
    v = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(k, width))))[0]
    right, left, back = v, np.zeros((width, 0)), np.zeros((width, 0))
    while True:
        p, g = v, both(v)
        for _ in range(2):
            shared = left.T @ g
            p, g = p - left @ shared, g - back @ shared
        squares, turn = np.linalg.eigh((p.T @ g + g.T @ p) / 2)
        largest = max(squares.max(initial=0), np.square(np.linalg.norm(back, axis=0)).max(initial=0))
        kept = squares > width * np.finfo(float).eps * largest
        norms = np.sqrt(squares[kept])
        left, back = np.hstack([left, p @ turn[:, kept] / norms]), np.hstack([back, g @ turn[:, kept] / norms])
        # back = X'U for the left vectors U, so the small matrix U'XV is block bidiagonal.
        u, values, vt = np.linalg.svd(back.T @ right, full_matrices=False)
        v = orthonormal(back[:, back.shape[1] - int(kept.sum()):], right, 1e-12 * values.max(initial=0))
        error = np.linalg.norm(back @ u[:, :k] - right @ vt[:k].T * values[:k], axis=0).max(initial=0)
        if not v.shape[1] or right.shape[1] >= width or (len(values) >= k and error <= tolerance * values[0]):
            found = values[:k] > 1e-7 * values.max(initial=0)
            return values[:k][found], right @ vt[:k][found].T
        right = np.hstack([right, v])


def whiten(vectors: DataFrame, k: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's coordinates along the ``k`` leading components, scaled to unit variance.

    ``vectors`` has (vec_id, embedding); other columns are ignored. A component c
    counts as the whole number x = floor(scale * c). The components are fitted to
    each distinct vector x once (n of them), so copies don't weigh more.

    Returns for each row and component: vec_id, component (from 1, by falling
    variance), n, deviation (the exact squared distance of n*x from the sum of the fitted
    vectors; null if it exceeds 64 bits), whitened, explained (the component's share of
    all variance) and identity_error (the largest difference between the fitted
    vectors' whitened covariance and the identity).

    Vectors that are null or hold null or non-finite entries are left out. Shorter
    vectors are filled up with zeros. Repeated rows each give rows. Components
    without variance are not returned, so that equal vectors alone, or an empty
    table, give an empty result.
    """
    xs = whole_vectors(vectors, scale)
    width = xs.agg(F.max(F.size("x"))).first()[0] or 0
    xs = padded(xs, width)
    packed = blocks(xs.select("x").distinct(), width)
    n, sums = exact_sums(packed, width) if width else (0, [])
    mean = np.array([s / n for s in sums]) if n else np.zeros(width)

    values, axes = (singular_vectors(lambda q: summed(packed, mean, q.shape, lambda x: x.T @ (x @ q)), width, k)
                    if n > 1 else (np.zeros(0), np.zeros((width, 0))))
    project = axes * np.sqrt(n) / values
    k = len(values)
    total = float(summed(packed, mean, (1,), lambda x: np.square(x).sum())[0]) if k else 1.0
    explained = np.square(values) / total
    covariance = summed(packed, mean, (k, k), lambda x: (x @ project).T @ (x @ project)) / n if k else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))
    most = max(map(abs, sums), default=0)

    def run(batches):
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = matrix(batch.column(1), width)
            if width * (n * int(np.abs(x.astype(float)).max()) + most) ** 2 < LONG:
                apart = n * x - np.array(sums)
                squares = np.square(apart).sum(1).tolist()
            else:
                apart = n * x.astype(object) - np.array(sums, object)
                squares = [s if s < LONG else None for s in (apart ** 2).sum(1)]
            rows = len(x)
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array([n] * (rows * k), pa.int64()),
                 pa.array(squares, pa.int64()).take(each),
                 pa.array((apart.astype(float) / n @ project).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array([error] * (rows * k))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return xs.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                              "identity_error double")
