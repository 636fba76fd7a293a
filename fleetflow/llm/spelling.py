"""Grouping spelling variants: words one letter apart, each led to its common form."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import id_and_text, saved

#: Letters are A-Z, a-z and the characters from U+00C0 to U+00FF; all else parts words. Only A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: Different words that a task counts before it hands them on.
HELD = 300_000
#: Words in a region (as sampled), sampled words for each region, and words in a leaf of a region's own tree.
REGION, SAMPLED, LEAF = 20_000, 64, 24


def runs(text: str | None) -> list[bytes]:
    """The runs of letters in ``text``, A-Z lower-cased, as Latin-1 (one byte for each letter)."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """(word, n) of all words long and frequent enough."""
    def run(batches):
        counts = Counter()

        def held():
            words = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                               pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(1):
                counts.update(runs(text.as_py()))
                if len(counts) > HELD:
                    yield held()
                    counts.clear()
        yield held()

    return (id_and_text(docs).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def spelt(words: list[str]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word. Accented letters share the places of others, which keeps all bounds on differences."""
    counts, rows = np.zeros((len(letters), 32), np.int32), np.arange(len(letters))
    for column in letters.T:
        counts[rows, column & 31] += 1
    return counts


class KdTree:
    """A k-d tree over letter counts. Each inner node parts its vectors at ``cut`` in dimension ``axis``."""

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.axis, self.cut, self.below, self.above, members = [], [], [], [], []
        waiting = [(np.arange(len(vectors)), None, 0)]
        while waiting:
            rows, side, parent = waiting.pop()
            node = len(self.axis)
            if side is not None:
                side[parent] = node
            own = vectors[rows]
            axis = int(own.var(0).argmax()) if len(rows) > leaf_size else 0
            values = own[:, axis]
            if len(rows) <= leaf_size or values.min() == values.max():
                self.axis.append(-1)
                self.cut.append(len(members))
                members.append(rows)
            else:
                cut = min(int(np.partition(values, len(values) // 2)[len(values) // 2]), int(values.max()) - 1)
                self.axis.append(axis)
                self.cut.append(cut)
                waiting += [(rows[values <= cut], self.below, node), (rows[values > cut], self.above, node)]
            self.below.append(-1)
            self.above.append(-1)
        self.leaves = len(members)
        self.members = np.concatenate(members)
        self.starts = np.cumsum([0, *map(len, members)])
        self.axis, self.cut, self.below, self.above = map(np.array, (self.axis, self.cut, self.below, self.above))

    def visit(self, vectors: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf whose box comes within ``more`` letters added and ``less`` letters taken away (0 or 1) of a row."""
        row = np.arange(len(vectors))
        node, more, less = np.zeros(len(row), int), np.full(len(row), more), np.full(len(row), less)
        rows, leaves = [], []
        while len(row):
            axis = self.axis[node]
            done = axis < 0
            rows.append(row[done])
            leaves.append(self.cut[node[done]])
            row, node, more, less, axis = (a[~done] for a in (row, node, more, less, axis))
            value, cut = vectors[row, axis], self.cut[node]
            low = value <= cut
            both = np.flatnonzero(np.where(low, (value == cut) & (more > 0), (value == cut + 1) & (less > 0)))
            here, there = np.where(low, self.below[node], self.above[node]), np.where(low, self.above[node], self.below[node])
            row, node = np.append(row, row[both]), np.append(here, there[both])
            more, less = np.append(more, more[both] - low[both]), np.append(less, less[both] - ~low[both])
        return np.concatenate([np.zeros(0, int), *rows]), np.concatenate([np.zeros(0, int), *leaves])


class Vocabulary:
    """Words of one length in a tree, searched for those one letter from other words."""

    def __init__(self, words: list[str]):
        self.letters = spelt(words)
        counts = letter_counts(self.letters)
        self.tree, self.odd = KdTree(counts, LEAF), parities(counts)

    def near(self, words: list[str], chunk: int = 4096):
        """(rows of ``words``, rows of the vocabulary) of all pairs that differ by one letter replaced, or added to the word."""
        letters = spelt(words)
        counts = letter_counts(letters)
        longer, odd = self.letters.shape[1] > letters.shape[1], parities(counts)
        for start in range(0, len(words), chunk):
            row, leaf = self.tree.visit(counts[start:start + chunk], 1, 0 if longer else 1)
            sizes = self.tree.starts[leaf + 1] - self.tree.starts[leaf]
            ends = np.cumsum(sizes)
            left = np.repeat(row + start, sizes)
            right = self.tree.members[np.arange(len(left)) + np.repeat(self.tree.starts[leaf] - ends + sizes, sizes)]
            # One letter changes the parity of at most two counts.
            close = np.bitwise_count(odd[left] ^ self.odd[right]) <= 2
            left, right = left[close], right[close]
            step = max(1, (1 << 24) // self.letters.shape[1])
            for i in range(0, len(left), step):
                a, b = left[i:i + step], right[i:i + step]
                same = one_added(letters[a], self.letters[b]) if longer else (letters[a] != self.letters[b]).sum(1) == 1
                yield a[same], b[same]


def parities(counts: np.ndarray) -> np.ndarray:
    return ((counts & 1).astype(np.uint32) << np.arange(32, dtype=np.uint32)).sum(1, dtype=np.uint32)


def one_added(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is the row of ``short`` with one letter put in."""
    head = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return head + tail >= short.shape[1]


def regions(words: DataFrame) -> dict[int, tuple[int, KdTree]]:
    """For each word length, the number of its first region and the tree that deals its words to regions.

    The trees are fitted to SAMPLED words for every REGION words; they set how
    evenly words are dealt, not which pairs are found.
    """
    sizes = {r.letters: r.words for r in words.groupBy(F.length("word").alias("letters")).agg(F.count("*").alias("words")).collect()}
    wanted = SAMPLED * -(-sum(sizes.values()) // REGION)
    sample = [r.word for r in words.orderBy(F.xxhash64("word")).limit(wanted).select("word").collect()]
    found, first = {}, 0
    for length, size in sorted(sizes.items()):
        own = [w for w in sample if len(w) == length]
        vectors = letter_counts(spelt(own)) if own else np.zeros((1, 32), np.int32)
        tree = KdTree(vectors, -(-len(vectors) // -(-size // REGION)))
        found[length] = first, tree
        first += tree.leaves
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every ordered pair of ``words`` that differ by one letter inserted, deleted or replaced.

    One edit changes letter counts by two in all at most. A word therefore goes to
    the region that its counts lie in, and to those whose boxes are within one edit: of
    words as long, and of words one letter longer. Each region searches its own tree
    in the same way and compares the letters of what is left.
    """
    held = regions(words)
    if not held:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))

    def deal(batches):
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            lengths = np.array([len(w) for w in texts], int)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(spelt(texts[rows].tolist()))
                # Words that live in a region (0), that look there for words as long (1), or for longer ones (2).
                for kind, size, more, less in ((0, length, 0, 0), (1, length, 1, 1), (2, length + 1, 1, 0)):
                    if size in held:
                        first, tree = held[size]
                        row, leaf = tree.visit(counts, more, less)
                        picked = batch.take(pa.array(rows[row]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(first + leaf, pa.int32()), pa.array(np.full(len(row), kind, np.int8)), *picked.columns],
                            ["region", "kind", "word", "n"])

    def search(rows: pa.Table) -> pa.Table:
        kinds, words_, ns = (rows.column(i).to_numpy() for i in (1, 2, 3))
        own = kinds == 0
        out = [], [], []
        if own.any():
            known, known_n = words_[own], ns[own]
            vocabulary = Vocabulary(known.tolist())
            for kind in (1, 2):
                asking, asking_n = words_[kinds == kind], ns[kinds == kind]
                for a, b in vocabulary.near(asking.tolist()) if len(asking) else ():
                    for part, values in zip(out, (asking[a], known[b], known_n[b])):
                        part.append(values)
                    if kind == 2:
                        for part, values in zip(out, (known[b], asking[a], asking_n[a])):
                            part.append(values)
        return pa.table([pa.array(np.concatenate(x) if x else [], t) for x, t in zip(out, (pa.string(), pa.string(), pa.int64()))],
                        ["word", "near", "near_n"])

    count = sum(tree.leaves for _, tree in held.values())
    dealt = words.select("word", "n").mapInArrow(deal, "region int, kind byte, word string, n long").repartition(count, "region")
    return dealt.groupBy("region").applyInArrow(search, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): the last word reached from form to form."""
    ahead = saved(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not ahead.join(further, "root", "left_semi").limit(1).count():
            return ahead
        ahead = saved(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_forms(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The common form of each word in ``docs`` (doc_id, text; other columns are ignored).

    Words are runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z lower-cased, of at
    least ``min_letters`` letters and ``min_count`` occurrences. Two words are near if
    one letter inserted, deleted or replaced parts them. A word's form is the
    most frequent near word (ties: the first by code point), if it occurs at
    least ``ratio`` times as often; its root is the last word reached from form to form.

    Returns word, form (or null), root (the word itself without a form), n, n_near, form_n.
    Null and blank texts have no words, repeated rows count each time, and an
    empty table gives an empty result.
    """
    words = saved(word_counts(docs, min_letters, min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    led = F.col("best.order") * -1 >= F.col("n") * ratio
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(led, -F.col("best.order")).alias("form_n")), "near-words")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
