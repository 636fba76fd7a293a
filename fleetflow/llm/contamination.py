"""Finding and removing passages of benchmark items in training documents."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import id_and_text, pieces
from fleetflow.llm.words import word_places, words

RESULT = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "spans array<struct<start:int,end:int>>")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    Each state stands for a set of word sequences that end at the same places
    of the items. ``found(state)`` lists the windows that end there: pairs of a
    length and the ids of the items it belongs to. A window is ``window`` words
    of an item in a row, or a whole item that has fewer.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min([window, *(len(ws) for _, ws in items if ws)])
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in ws]) for item, ws in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        own: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, codes in coded:
            size, state = min(window, len(codes)), 0
            for i, code in enumerate(codes, 1):
                state = self.step[state][code]
                if i >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    own[at][size].add(item)
        self.own = {at: [(n, frozenset(x)) for n, x in sizes.items()] for at, sizes in own.items()}
        self.known: dict[int, list] = {-1: [], 0: []}

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, before: int, code: int) -> int:
        """The state reached from ``before`` by ``code``, holding nothing longer than that."""
        at = self.step[before][code]
        if self.length[at] == self.length[before] + 1:
            return at
        copy = self._new(self.length[before] + 1, dict(self.step[at]), self.link[at])
        self.link[at] = copy
        while before >= 0 and self.step[before].get(code) == at:
            self.step[before][code] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.step[last]:
            return self._split(last, code)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.step[last]:
            self.step[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def found(self, state: int) -> list[tuple[int, frozenset]]:
        above = []
        while state not in self.known:
            above.append(state)
            state = self.link[state]
        for at in reversed(above):
            self.known[at] = self.own.get(at, []) + self.known[self.link[at]]
        return self.known[above[0] if above else state]

    def match(self, text_words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items those belong to."""
        codes = np.fromiter(map(self.vocabulary.get, text_words, [0] * len(text_words)), np.int32, len(text_words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (codes > 0).view(np.int8), [0]])))
        change, items = np.zeros(len(codes) + 1, np.int32), set()
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            state = length = 0
            for i, code in enumerate(codes[start:end].tolist(), int(start) + 1):
                while state and code not in self.step[state]:
                    state = self.link[state]
                    length = self.length[state]
                if code in self.step[state]:
                    state, length = self.step[state][code], length + 1
                reached = [(n, x) for n, x in self.found(state) if n <= length] if length >= self.shortest else ()
                if reached:
                    change[i - max(n for n, _ in reached)] += 1
                    change[i] -= 1
                    items.update(*(x for _, x in reached))
        return np.cumsum(change[:-1]) > 0, items


def automata(items: DataFrame, window: int, max_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each over at most ``max_words`` words (or one item)."""
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ws = words(row[1])
        if held and size + len(ws) > max_words:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        if ws:
            held.append((row[0], ws))
            size += len(ws)
    yield ItemAutomaton(held, window)


def match_items(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05,
                max_automaton_words: int = 250_000) -> DataFrame:
    """How far each row of ``docs`` repeats the test ``items``.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    n_items and items_sha256 (of the sorted ids, comma-joined), contaminated
    (any hit, and hits make up ``min_share`` of the words or more) and spans
    (code-point offsets of the hit passages).

    Words are letters, digits and non-ASCII characters with A-Z lower-cased. A
    null or wordless text has no words and no hits. Null and wordless items match
    nothing; the windows of an item with a null id count, its id is not named.
    Rows that repeat give a row each, other columns are ignored.

    The automaton of the items is sent to every task, so its size is bounded:
    ``max_automaton_words`` words take about 300 MB in each Python worker. A larger set
    of items is cut into several automata, and the documents pass through them one
    after the other without a shuffle.
    """
    spark = docs.sparkSession
    state = id_and_text(docs).select("doc_id", "text", F.lit(None).cast("binary").alias("hit"),
                                     F.lit(None).cast("array<string>").alias("items"))
    schema = state.schema
    for automaton in automata(items, window, max_automaton_words):
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))

        def scan(batches, shared=shared):
            automaton = cloudpickle.loads(shared.value)
            for batch in pieces(batches):
                hits, named = [], []
                for text, hit, before in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                    inside, own = automaton.match(words(text))
                    if hit is not None:
                        inside |= np.unpackbits(np.frombuffer(hit, np.uint8), count=len(inside)).astype(bool)
                    hits.append(np.packbits(inside).tobytes())
                    named.append(sorted({*own, *(before or ())} - {None}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(hits, pa.binary()), pa.array(named, pa.list_(pa.string()))],
                    ["doc_id", "text", "hit", "items"])

        state = state.mapInArrow(scan, schema)

    def summed(batches):
        for batch in pieces(batches):
            rows = []
            for doc, text, hit, named in zip(*(x.to_pylist() for x in batch.columns)):
                bits = np.unpackbits(np.frombuffer(hit, np.uint8))
                n_hit, n_words, spans = int(bits.sum()), len(words(text)), []
                if n_hit:
                    places = word_places(text)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], bits[:n_words].view(np.int8), [0]])))
                    spans = [{"start": places[s][0], "end": places[e - 1][1]} for s, e in edges.reshape(-1, 2)]
                digest = hashlib.sha256(",".join(named).encode()).hexdigest()
                rows.append((doc, n_words, n_hit, len(named), digest, n_hit > 0 and n_hit / n_words >= min_share, spans))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.bool_(), SPANS]
            names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

    return state.mapInArrow(summed, RESULT)


def without_items(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the documents that test items contaminate; the rest stays as it is.

    Rows with a null id stay.
    """
    bad = match_items(docs, items, window, min_share).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def cut_items(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """``docs`` with the matched passages cut out of contaminated documents.

    Rows with a null id, and documents below the coverage limit, stay as they
    are. Rows that share an id are all cut where that id's first row was hit.
    """
    spans = match_items(docs, items, window, min_share).where("contaminated").groupBy("doc_id").agg(
        F.first("spans").alias("_cut_spans"))
    rest = F.expr("""concat(
        array_join(transform(_cut_spans, (s, i) -> substring(text, if(i = 0, 0, _cut_spans[i - 1].end) + 1,
                   s.start - if(i = 0, 0, _cut_spans[i - 1].end))), ''),
        substring(text, element_at(_cut_spans, -1).end + 1))""")
    return docs.join(spans, "doc_id", "left").withColumn(
        "text", F.when(F.col("_cut_spans").isNull(), F.col("text")).otherwise(rest)).select(docs.columns)
