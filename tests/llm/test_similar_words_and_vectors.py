"""Document overlap, spelling forms and whitening, each against a direct computation over small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from fleetflow.llm import jaccard, spelling, whitening

DOC = "doc_id long, text string, source string, n int, word string, key string"


def documents(spark, texts, start=0):
    """Documents start, start + 1, ... with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(start + i, t, None, i, "x", "y") for i, t in enumerate(texts)], DOC)


def prose(rng, n, vocabulary=500):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def shingle_set(text, size=4):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, ids, share=85):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= share * (len(sets[a]) + len(sets[b]) - both):
            root = [root[a] if r == root[b] else r for r in root]
    return {i: (len(s), min(ids[k] for k, r in enumerate(root) if r == root[n])) for n, (i, s) in enumerate(zip(ids, sets))}


@pytest.fixture(scope="module")
def drifting():
    """Chains of texts that drift apart, copies, a passage that many share, odd and long texts."""
    rng = random.Random(11)
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three four", prose(rng, 15000)]
    texts.append(texts[-1] + " more words at the end")
    for _ in range(4):
        words = prose(rng, 150).split()
        for _ in range(14):
            texts.append(" ".join(words))
            at = rng.randrange(len(words) - 6)
            words[at:at + rng.randrange(1, 6)] = prose(rng, rng.randrange(1, 4)).split()
    passage = prose(rng, 120)
    texts += [f"{passage} {prose(rng, rng.randrange(1, 30))}" for _ in range(20)] + [texts[10]] * 5
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("held", [jaccard.HELD, 400])
def test_similar_documents_match_all_pairs(spark, drifting, held):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents(spark, drifting, 50), held=held).collect()}
    assert got == components(drifting, range(50, 50 + len(drifting)))


def test_regions_are_joined_whole():
    rng = np.random.default_rng(4)
    for _ in range(30):
        base = rng.integers(0, 2 ** 60, 60).astype(np.uint64)
        sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.06, 0.1]), rng.integers(0, 2 ** 60, 60).astype(np.uint64), base)) for _ in range(40)]
        root = list(range(40))
        for a, b in itertools.combinations(range(40), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if both >= 0.85 * (len(sets[a]) + len(sets[b]) - both):
                root = [root[a] if r == root[b] else r for r in root]
        found = list(range(40))
        for a, b in jaccard.region_links([x.tobytes() for x in sets], 0.15 + 1e-12):
            found = [found[a] if r == found[b] else r for r in found]
        assert len(set(found)) == len(set(root)) and len(set(zip(found, root))) == len(set(root))


def test_crowds_of_variants_take_few_scans(monkeypatch):
    """Variants of one text that drifted just out of reach of each other, most of them linked with none."""
    rng, scans, distances = np.random.default_rng(1), [], jaccard.Sets.distances
    monkeypatch.setattr(jaccard.Sets, "distances", lambda self, hashes: scans.append(1) or distances(self, hashes))
    monkeypatch.setattr(jaccard, "CELLS", 1 << 14)
    base = rng.integers(0, 2 ** 62, 200)
    sets = [np.unique(np.where(rng.random(200) < rng.uniform(0.06, 0.16), rng.integers(0, 2 ** 62, 200), base)).astype(np.uint64) for _ in range(400)]
    held = np.array([np.isin(np.unique(np.concatenate(sets)), x) for x in sets], float)
    both, sizes = held @ held.T, held.sum(1)
    close = 100 * both >= 85 * (sizes[:, None] + sizes - both)
    expected, found = np.arange(400), np.arange(400)
    for group, pairs in (expected, np.argwhere(close)), (found, jaccard.region_links([x.tobytes() for x in sets], 0.15 + 1e-12)):
        for a, b in pairs:
            group[group == max(group[a], group[b])] = min(group[a], group[b])
    assert (found == expected).all() and 1 < len(set(found)) < 400
    assert len(scans) < 10


def test_repeated_rows_and_null_ids(spark):
    text = "the same few words stand here twice"
    rows = [(1, text), (1, text), (None, text), (7, text.upper()), (None, "something else that nobody has"), (9, None)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 2, 0), (0, 4, 1), (1, 4, 1), (1, 4, 1), (7, 4, 1), (9, 0, 9)]


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "REGION", 40)
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    counts = {}
    for stem in stems:
        counts[stem] = rng.choice([2, 30, 400])
        for _ in range(5):
            at, letter = rng.randrange(len(stem)), rng.choice("abé")
            counts.setdefault(rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]]), rng.choice([1, 2, 3]))
    counts |= {"q" * 30_000: 2, "q" * 30_001: 20}
    texts = [None, "", "12 !?", *(f" {w.replace('a', 'A')}9" * n for w, n in counts.items())]
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(documents(spark, texts)).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(form) > 20


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 7)) * [5, 3, 3, 2, 1, 0.5, 0]
    rows = [(i, v, "x") for i, v in enumerate(x.tolist())] + [(900 + i, x[0].tolist(), "x") for i in range(50)]
    bad = [(1000, None, "x"), (1001, [1.0, None], "x"), (1002, [float("nan")], "x"), (1003, [float("inf")] * 7, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n string")).toPandas()
    whole = np.floor(256 * x).astype(int)
    fitted = np.unique(whole, axis=0)
    n, mean = len(fitted), fitted.mean(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 4 * 350 and set(got.n) == {n} and got.identity_error.max() < 1e-10
    for k in range(4):
        own = got[got.component == k + 1].sort_values("vec_id")
        want = (whole - mean) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = own.whitened.to_numpy()
        assert np.allclose(mine[:300] * np.sign(mine[:300] @ want), want, atol=1e-9) and np.allclose(mine[300:], mine[0])
        assert np.allclose(own.explained, values[-1 - k] / values.sum())
        assert own.deviation.tolist()[:300] == ((n * whole - fitted.sum(0)) ** 2).sum(1).tolist()


def test_whitening_finds_equal_variances_and_skips_missing_ones(spark):
    corners = [(i, [float(a), float(b), float(c), 0.0], 0) for i, (a, b, c) in enumerate(itertools.product((-1, 1), repeat=3))]
    got = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<double>, n int")).toPandas()
    assert sorted(set(got.component)) == [1, 2, 3] and np.allclose(got.explained, 1 / 3) and got.identity_error.max() < 1e-12


def test_large_components_keep_exact_deviations_or_none(spark):
    rows = [(1, [1e7, 2.0]), (2, [-1e7, 1.0]), (3, [1e12, 0.0]), (4, [5.0])]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = [[256 * int(c) for c in (*v, 0)[:2]] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    exact = [sum((4 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert got == {i + 1: e if e < 2 ** 63 else None for i, e in enumerate(exact)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([(1, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert jaccard.similar_documents(docs).count() == spelling.spelling_forms(docs).count() == 0
    assert whitening.whiten(vectors).count() == whitening.whiten(vectors.limit(0)).count() == 0
