"""Toxicity scores from a linear-chain conditional random field over words."""

from dataclasses import dataclass, field
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import id_and_text, pieces, saved
from fleetflow.llm.words import word_places, words

#: Word beginnings (in bytes) that carry evidence besides whole words, so inflected forms not seen in training are known by their stem.
STEMS = (4, 5, 6)
#: Evidence is the lower bound, at this many standard errors, of a feature's log odds of standing in a toxic document.
#: Weak words count too: how much evidence makes a text toxic is left to the fitted chain and its calibration.
ERRORS = 1.0
LEAST_EVIDENCE = 1.5
#: Texts of one label count as copies if so many of their smallest shingle hashes agree.
MARKS = 4
RESULT = "doc_id long, score double, predicted int, spans array<struct<start:int,end:int>>"


def features(word: bytes) -> list[bytes]:
    """A word's features: itself, and its beginnings (marked by a trailing dash)."""
    return [word, *(word[:n] + b"-" for n in STEMS if len(word) >= n)]


class Evidence(dict):
    """Evidence of each word met so far; 0 for a word that says nothing."""

    def __init__(self, table: dict[bytes, float], most: int = 300_000):
        super().__init__()
        self.table, self.most = table, most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = max(self.table.get(x, 0.0) for x in features(word))
        return value


@dataclass
class Chain:
    """A two-state chain (clean, toxic) over the words of a text.

    ``enter``, ``leave`` and ``stay`` score the moves into, out of and within
    the toxic state against staying clean; a toxic word scores ``bias`` plus
    ``weight`` times its evidence. Between two words with evidence all steps are
    alike, so their product is a matrix power, taken in closed form: a text
    costs a step for each word with evidence, whatever its length.
    """

    enter: float = -1.0
    leave: float = 0.0
    stay: float = 0.5
    bias: float = -5.0
    weight: float = 1.0
    table: dict[bytes, float] = field(default_factory=dict)
    #: Slope and middle of the logistic curve from a text's highest marginal (as log odds) to its score.
    slope: float = 1.0
    middle: float = 0.0

    def plain(self) -> np.ndarray:
        return np.exp([[0.0, self.enter + self.bias], [self.leave, self.stay + self.bias]])

    def powers(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """plain() to each of ``steps``, scaled, and the logarithms of the scales."""
        m = self.plain()
        half, det = np.trace(m) / 2, np.linalg.det(m)
        root = np.sqrt(max(half * half - det, 1e-300))
        high, low = half + root, half - root
        ratio = np.power(low / high, steps)[:, None, None]
        eye = np.eye(2)
        return ((m - low * eye) + ratio * (high * eye - m)) / (high - low), steps * np.log(high)

    def marginals(self, places: np.ndarray, evidence: np.ndarray, n_words: int) -> np.ndarray:
        """Probability of the toxic state at each of ``places``, by the forward-backward pass over all ``n_words``."""
        between, _ = self.powers(np.diff(np.concatenate([[-1], places, [n_words - 1]])).astype(float) - 1)
        plain, lift = self.plain(), np.exp(np.minimum(self.weight * evidence, 50.0))
        forward, backward = np.empty((len(places), 2)), np.empty((len(places), 2))
        now = np.array([1.0, 0.0])
        for i, up in enumerate(lift):
            now = now @ between[i] @ plain * (1.0, up)
            forward[i] = now = now / now.sum()
        after, _ = self.powers(np.array([float(n_words - 1 - places[-1])]))
        now = after[0] @ np.ones(2)
        for i in range(len(places) - 1, -1, -1):
            backward[i] = now / now.sum()
            now = between[i] @ (plain @ (np.array([1.0, lift[i]]) * backward[i]))
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def scored(self, chance: float) -> float:
        """The chance that a text whose highest marginal is ``chance`` is labelled toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (log_odds(chance) - self.middle), -700, 700)))

    def quiet(self) -> float:
        """Probability of the toxic state at a word in a long text without evidence."""
        p = self.powers(np.array([64.0]))[0][0]
        forward, backward = np.array([1.0, 0.0]) @ p, p @ np.ones(2)
        both = forward * backward
        return float(both[1] / both.sum())

    def read(self, text: str | None, known: Evidence) -> tuple[float, list[tuple[int, int]]]:
        """A text's score, the highest marginal of its words, and the offsets of words that are toxic rather than not."""
        found = np.fromiter(map(known.__getitem__, ws := words(text)), float, len(ws))
        places = np.flatnonzero(found)
        if not len(places):
            return (float(self.scored(self.quiet())) if ws and self.table else 0.0), []
        chance = self.marginals(places, found[places], len(ws))
        toxic = places[chance >= 0.5]
        offsets = word_places(text) if len(toxic) else []
        return float(self.scored(chance.max())), [offsets[i] for i in toxic]


def log_odds(p):
    p = np.clip(p, 1e-12, 1 - 1e-12)
    return np.log(p / (1 - p))


def descend(loss, start: np.ndarray, steps: int = 60) -> np.ndarray:
    """A minimum of a smooth function of a few numbers, by gradient steps that each lower it."""
    at, now, rate = start, loss(start), 1.0
    for _ in range(steps):
        slope = np.array([(loss(at + d) - loss(at - d)) / 2e-4 for d in np.eye(len(at)) * 1e-4])
        while rate > 1e-6 and not (tried := loss(at - rate * slope)) < now:
            rate /= 2
        if rate <= 1e-6:
            break
        at, now, rate = at - rate * slope, tried, rate * 2
    return at


def likelihood(chain: Chain, gaps: np.ndarray, evidence: np.ndarray, toxic: np.ndarray, tail: np.ndarray) -> float:
    """Mean log likelihood of tagged texts; each row is a text, padded where the gap is negative."""
    plain = chain.plain()
    state, scale, path = np.tile([1.0, 0.0], (len(gaps), 1)), np.zeros(len(gaps)), np.zeros(len(gaps))
    before = np.zeros(len(gaps), int)
    for i in range(gaps.shape[1]):
        on = gaps[:, i] >= 0
        power, log_scale = chain.powers(gaps[on, i])
        lift = chain.weight * evidence[on, i]
        now = np.einsum("ni,nij->nj", state[on], power) @ plain * np.exp(np.stack([0 * lift, lift], 1))
        total = now.sum(1)
        state[on], scale[on] = now / total[:, None], scale[on] + np.log(total) + log_scale
        y, was = toxic[on, i], np.where(gaps[on, i] > 0, 0, before[on])
        path[on] += np.where((gaps[on, i] > 0) & (before[on] == 1), chain.leave, 0) + np.log(plain[was, y]) + y * lift
        before[on] = y
    power, log_scale = chain.powers(tail)
    scale += np.log(np.einsum("ni,nij->n", state, power)) + log_scale
    path += np.where((tail > 0) & (before == 1), chain.leave, 0)
    return float((path - scale).mean())


def stretches(places: list[int], values: list[float], n_words: int, label: int, most: int = 64):
    """A tagged text in parts of up to ``most`` words with evidence: the words between them, their evidence, the words after, the label."""
    between = np.diff([-1, *places]) - 1
    for start in range(0, len(places), most):
        last = min(start + most, len(places)) - 1
        after = n_words - 1 - places[last] if last + 1 == len(places) else 0
        yield between[start:last + 1], values[start:last + 1], after, label


def fit_chain(table: dict[bytes, float], tagged: list[tuple[list[int], list[float], int, int]], steps: int = 60) -> Chain:
    """The chain that makes the tagged words likeliest.

    ``tagged`` has, for each text, the places and evidence of its words with
    evidence, its number of words and its label. In a toxic text these words are
    toxic; all others are clean. Long texts are fitted a stretch at a time.
    """
    tagged = [x for x in tagged if x[0]]
    if not tagged:
        return Chain(table=table)
    parts = [part for x in tagged for part in stretches(*x)]
    width = max(len(x[0]) for x in parts)
    gaps, evidence, toxic = (np.full((len(parts), width), v) for v in (-1.0, 0.0, 0.0))
    tail = np.zeros(len(parts))
    for i, (between, values, after, label) in enumerate(parts):
        k = len(between)
        gaps[i, :k], evidence[i, :k], toxic[i, :k], tail[i] = between, values, label, after
    toxic = toxic.astype(int)
    start = Chain(table=table)
    first = np.array([start.enter, start.leave, start.stay, start.bias, start.weight])
    at = descend(lambda x: 0.002 * float(((x - first) ** 2).sum())
                 - likelihood(Chain(*x, table=table), gaps, evidence, toxic, tail), first)
    chain = Chain(*map(float, at), table=table)
    highest = log_odds(np.array([chain.marginals(np.array(p), np.array(e), n).max() for p, e, n, _ in tagged]))
    label = np.array([x[3] for x in tagged])
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))

    def curve(x):
        return 0.0001 * (x[0] - 1) ** 2 + float(share @ np.logaddexp(0, (1 - 2 * label) * x[0] * (highest - x[1])))

    chain.slope, chain.middle = map(float, descend(curve, np.array([1.0, 0.0]), 400))
    return chain


def copy_mark(ws: list[bytes]) -> int:
    """A number that near copies share: a hash of the smallest hashes of a text's three-word shingles."""
    shingles = set(map(b" ".join, zip(ws, ws[1:], ws[2:]))) or {b" ".join(ws)}
    smallest = nsmallest(MARKS, map(xxhash.xxh64_intdigest, shingles))
    return xxhash.xxh64_intdigest(np.array(smallest, "<u8").tobytes()) >> 1


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> Chain:
    """Learn from a bounded sample of labelled documents.

    ``labels`` has (doc_id, toxic). Up to ``max_documents`` of its rows, chosen by
    the hash of their ids, are matched with ``docs``; near copies of one text
    with one label count once, as the one of smallest id. Words and stems that stand in toxic documents far more often than
    in others become evidence, which tags the words that the chain is fitted to.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = id_and_text(docs)
    chosen = texts.join(F.broadcast(sample), "doc_id").where("text is not null").select("toxic", "text", "doc_id")
    chosen = saved(chosen, "toxicity-sample")

    def sketched(batches):
        for batch in pieces(batches):
            marks, found = [], []
            for text in batch.column(1).to_pylist():
                ws = words(text)
                marks.append(copy_mark(ws))
                found.append(sorted({x for w in set(ws) for x in features(w)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(marks, pa.int64()), pa.array(found, pa.list_(pa.binary()))],
                ["toxic", "doc_id", "mark", "found"])

    each = chosen.mapInArrow(sketched, "toxic int, doc_id long, mark long, found array<binary>").groupBy("toxic", "mark").agg(
        F.min(F.struct("doc_id", "found"))["found"].alias("found"))
    counts = each.select("toxic", F.explode(F.concat("found", F.array(F.lit(b"")))).alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    rows = counts.where("t >= 3 and t > c or feature = X''").toPandas()
    whole = rows[rows.feature.map(len) == 0]
    if whole.empty or not whole.t.iloc[0] or not whole.c.iloc[0]:
        return Chain()
    n_toxic, n_clean = float(whole.t.iloc[0]), float(whole.c.iloc[0])
    odds = np.log((rows.t + 0.5) / (n_toxic + 1)) - np.log((rows.c + 0.5) / (n_clean + 1))
    sure = odds - ERRORS * np.sqrt(1 / (rows.t + 0.5) + 1 / (rows.c + 0.5))
    table = {bytes(k): float(v) for k, v in zip(rows.feature, sure) if len(k) and v >= LEAST_EVIDENCE}

    def tagged(batches):
        known = Evidence(table)
        for batch in pieces(batches):
            out = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ws = words(text)
                pairs = [(i, e) for i, e in enumerate(map(known.__getitem__, ws)) if e]
                out.append(([i for i, _ in pairs], [e for _, e in pairs], len(ws), toxic))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*out), (pa.list_(pa.int32()), pa.list_(pa.float64()), pa.int32(), pa.int32()))],
                ["places", "evidence", "n_words", "toxic"])

    seen = chosen.mapInArrow(tagged, "places array<int>, evidence array<double>, n_words int, toxic int")
    return fit_chain(table, [tuple(x) for x in seen.where("size(places) > 0").collect()])


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, score, predicted, spans) for every row of ``docs``.

    The score is the highest probability, over the words of the whole text, of
    being toxic; ``spans`` are the code-point offsets of words that are toxic
    rather than not. Null, empty and wordless texts score 0. Only the text is
    looked at; rows that repeat give a row each.
    """
    def run(batches):
        known = Evidence(chain.table)
        for batch in pieces(batches):
            read = [chain.read(x, known) for x in batch.column(1).to_pylist()]
            scores = np.array([s for s, _ in read])
            spans = [[{"start": s, "end": e} for s, e in x] for _, x in read]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "score", "predicted", "spans"])

    return id_and_text(docs).mapInArrow(run, RESULT)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic by a chain learnt from ``labels``. Rows with a null id stay."""
    bad = score(docs, train(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
