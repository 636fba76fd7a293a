"""Operators for training text, each against a direct computation over small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetflow.llm import (contamination, linechunks, maintext, mixture, personal, simhash, suffixes, tokenfile, topk,
                           toxicity)
from fleetflow.llm.components import connected_components

DOC = "doc_id long, text string, source string, lang string, bits int, score string"


def documents(spark, texts, sources=None):
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    rows = [(i, t, (sources or {}).get(i, "a"), None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Nulls, blanks, copies, near copies, shared passages and one long text."""
    rng = random.Random(5)
    base, passage = prose(rng, 300), prose(rng, 60)
    near = [" ".join(w if i != k * 37 else "changed" for i, w in enumerate(base.split())) for k in range(1, 8)]
    shared = [f"{prose(rng, 20)}\n{passage}\n{prose(rng, 5)}" for _ in range(6)]
    return [None, "", " \n\t ", base, base, *near, *shared, "é" * 90, "é" * 90, "x" * 350, prose(rng, 9000), "one", "Zwei wörter"]


def test_components_of_a_chain_a_star_and_a_pair(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, *((7, i) for i in range(200, 260)), (5, 3), (3, 5), (9, 9), (None, 4)], "x long, y long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}, 3: 3, 5: 3}


def test_components_of_links_that_differ_each_time_they_are_computed(spark):
    def star(rows: pa.Table) -> pa.Table:
        ids = rows.column(0).to_pylist()
        return pa.table({"a": [random.SystemRandom().choice(ids)] * len(ids), "b": ids})

    links = spark.range(600).groupBy(F.expr("id div 6")).applyInArrow(star, "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: i // 6 * 6 for i in range(600)}


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r.doc_id: (r.bits, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [" ".join(words[i:i + 3]).lower() for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.product(range(len(texts)), repeat=2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (p - (p >> 63 << 64), root[i]) for i, p in enumerate(prints)}
    assert simhash.keep_one_of_each(documents(spark, texts)).count() == len(set(root))


def test_many_close_fingerprints_are_joined():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 24, (20_000, 5)).astype(np.uint64)
    bits = np.unique(np.bitwise_xor.reduce(flips, 1))
    links = simhash.reachable(bits, 3)
    assert len(links) == len(bits) - 1 and len({b for _, b in links}) == len(links)


def test_passages_of_items_match_a_direct_search(spark):
    rng = random.Random(2)
    for _ in range(60):
        window = rng.choice([3, 4])
        items = [(str(i), [bytes([97 + rng.randrange(3)]) for _ in range(rng.randrange(1, 9))]) for i in range(rng.randrange(4))]
        text = [bytes([97 + rng.randrange(4)]) for _ in range(rng.randrange(40))]
        hit, found = np.zeros(len(text), bool), set()
        for item, ws in items:
            n = min(window, len(ws))
            for k, p in itertools.product(range(len(ws) - n + 1), range(len(text) - n + 1)):
                if text[p:p + n] == ws[k:k + n]:
                    hit[p:p + n] = True
                    found.add(item)
        got, named = contamination.ItemAutomaton(items, window).match(text)
        assert (got == hit).all() and named == found


def test_contaminated_documents_go_and_several_automata_agree(spark):
    item = "The quick brown fox jumps over the lazy dog and then it sleeps until noon"
    docs = documents(spark, [None, "", f"Before. {item.upper()}! After.", "clean words only", f"{item} " + "far " * 400])
    items = spark.createDataFrame([(1, item), (2, "unseen item"), (3, None), (None, "")], "item_id long, text string")
    one = contamination.match_items(docs, items).orderBy("doc_id").collect()
    assert one == contamination.match_items(docs, items, max_automaton_words=1).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in one] == [(0, 0, False), (0, 0, False), (15, 1, True), (0, 0, False), (15, 1, False)]
    assert {r.doc_id for r in contamination.without_items(docs, items).collect()} == {0, 1, 3, 4}
    assert {r.doc_id: r.text for r in contamination.cut_items(docs, items).collect()}[2] == "Before. ! After."


def test_chain_marginals_match_all_tag_sequences():
    chain, places, evidence, n = toxicity.Chain(-1.2, 0.3, 0.4, -2.0, 1.1), np.array([1, 2, 5]), np.array([2.0, 0.5, 1.7]), 7
    up = np.zeros(n)
    up[places] = evidence
    total, toxic = 0.0, np.zeros(n)
    for tags in itertools.product((0, 1), repeat=n):
        moves = {(0, 0): 0, (0, 1): chain.enter, (1, 0): chain.leave, (1, 1): chain.stay}
        weight = np.exp(sum(moves[m] for m in zip((0, *tags), tags)) + sum((chain.bias + chain.weight * up) * tags))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(chain.marginals(places, evidence, n), toxic[places] / total)


def test_toxic_words_are_learnt_and_placed(spark):
    # Insults made up for the test.
    rng = random.Random(4)
    texts = [prose(rng, 40) + (" you grobnik " + prose(rng, 5) if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all(rows[i].predicted == (i % 4 == 0) for i in range(200)) and rows[200].score == rows[201].score == 0
    assert "grobnik" in {texts[196][s.start:s.end] for s in rows[196].spans}
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).where("score > 0").count() == 0


def test_toxic_words_of_few_labelled_texts_are_learnt(spark):
    # Insults made up for the test.
    rng = random.Random(9)
    insults = ["grobnik", "snarvel", "plodwick"]
    texts = [prose(rng, 40) + (f" {insults[i // 5 % 3]} {prose(rng, 5)}" if i % 5 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(120)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = {r.doc_id: r.predicted for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all(rows[i] for i in range(120, 200, 5)) and sum(rows[i] for i in range(120, 200)) <= 20


def test_texts_that_share_a_passage_all_teach_toxic_words(spark):
    # Insults made up for the test.
    rng = random.Random(10)
    passage = prose(rng, 40)
    texts = [f"{prose(rng, 30)} {passage}" + (" grobnik" if i % 4 == 0 else "") for i in range(120)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    rows = {r.doc_id: r.predicted for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all(rows[i] == (i % 4 == 0) for i in range(80, 120))
    assert toxicity.copy_mark([b"a", b"b"]) != toxicity.copy_mark([b"c", b"d"])


def test_mixture_meets_its_targets(spark, texts):
    sources = {i: [None, "a", "b", "c"][i % 4] for i in range(len(texts))}
    rows = mixture.words_taken(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size for r in rows)
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in rows} == sizes
    total, names = sum(sizes.values()), ["a", "b", "c", None]
    size = {s: sum(n for i, n in sizes.items() if sources[i] == s) for s in names}
    weight, full = dict(zip(names, (1, 2, 3, 1))), set()
    while True:
        rest = total - sum(3 * size[s] for s in full)
        level = rest / sum(weight[s] for s in names if s not in full)
        above = {s for s in names if s not in full and level * weight[s] > 3 * size[s]}
        if not above:
            break
        full |= above
    for s in names:
        own = [r for r in rows if sources[r.doc_id] == s]
        target = 3 * size[s] if s in full else level * weight[s]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= 64
    mixed = mixture.mixed(documents(spark, texts, sources)).collect()
    taken = {r.doc_id: r.taken for r in rows if r.taken}
    assert {r.doc_id: len(r.text.split()) for r in mixed} == taken


def test_each_source_and_pass_has_its_own_permutation(spark):
    for size in (1, 2, 3, 10, 1000):
        rows = spark.range(size).select("id", *(mixture.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(k)).alias(f"to{k}") for k in range(3)))
        orders = list(zip(*rows.orderBy("id").collect()))[1:]
        assert all(sorted(x) == list(range(size)) for x in orders)
    assert len(set(orders)) == 3
    # A part of a permutation is spread evenly, and neighbours do not stay together.
    assert all(30 <= sum(x // 250 == q for x in order[:200]) <= 70 for order in orders for q in range(4))
    assert all(sum(abs(a - b) == 1 for a, b in itertools.pairwise(order)) < 20 for order in orders)


def test_slots_of_the_mix_are_not_broadcast(spark, capsys):
    docs = spark.range(40).selectExpr("id doc_id", "repeat('word ', 100) text", "cast(id % 2 as string) source")
    mix = mixture.mixture(mixture.saved(mixture.placed(docs, (1, 2), 3), "mixture-rows"))
    mix.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_tokens_come_back_from_the_files(spark, texts, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [*texts, "a  b \n c\t d ", " lead", "trail ", "don't it's 12,5% ok…", "naïve x 　y", "日本 語 кот", "\x00 \x1c z"]
    tokenfile.write_tokens(documents(spark, odd), f"{tmp_path}/ids", path)
    rows = tokenfile.read_tokens(spark, f"{tmp_path}/ids")
    sums = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfile.checksums(rows).collect()}
    plain, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(odd):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert sums[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_an_encoder_that_forgets_words_gives_the_tokenizers_ids():
    rng = random.Random(3)
    parts = ["a", "B", "é", "ʰ", "'s", "'", "22", " ", " ", " the", "  ", "\n", "\u3000", "中", "😀", "<|endoftext|>", ".", "foo",
             "\x00", "\x1f", "\x85", "Ġ", "\xa0", "İ", "²", "e\u0301"]
    encoder = tokenfile.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most=50)
    for _ in range(1000):
        several = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5)]
        for text, ids in zip(several, encoder.encode(several), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_repeated_strings_go(spark, texts):
    rows = {r.doc_id: r for r in suffixes.without_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (rows[i].n_removed, bytes(rows[i].kept), rows[i].kept_sha256) == (gone.sum(), kept, hashlib.sha256(kept).hexdigest())


def test_loser_tree_gives_sorted_suffixes_and_shared_bytes():
    rng = random.Random(1)
    for n in (1, 2, 3, 7):
        sources, every = [], []
        for k in range(n):
            own = sorted({bytes(rng.choice(b"ab") for _ in range(8)) for _ in range(rng.randrange(1, 40))})
            every += [(x, (k, i)) for i, x in enumerate(own)]
            shared = [0, *(len(os.path.commonprefix(p)) for p in zip(own, own[1:]))]
            sources.append(suffixes.Run(k, shared, b"".join(x[s:] for x, s in zip(own, shared)), [k] * len(own), list(range(len(own))), 8))
        every.sort()
        common = [0, *(len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(every, every[1:]))]
        assert list(suffixes.merge(sources)) == [(place, c) for (_, place), c in zip(every, common)]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [rng.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, rng.randrange(6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.4]

        def cost(side):
            return sum(abs(v) for v, x in zip(scores, side) if (v > 0) != x and v) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(maintext.source_side(scores, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_main_text_leaves_boilerplate_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies to make this site better for you.</div>
      <article><h1>A&nbsp;title &amp; more</h1><p>First  paragraph, with <b>bold</b> words.<br>Next line.<p>Second one.
      <div class="ad">Buy our things now, they are cheap.</div></article>
      <section id="comments"><p>I liked this article a lot, thank you.</p></section><script>var t = "</p>";</script><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 6), (3, "v", "", 7), (None, "w", "<![x", 8)],
                                  "page_id long, url string, html string, text int")
    rows = {r.page_id: (r.text, r.n_chars) for r in maintext.extract(pages).collect()}
    text = "A title & more\nFirst paragraph, with bold words. Next line.\nSecond one."
    assert rows == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), None: ("", 0)}


def test_main_text_within_a_marked_wrapper_is_kept():
    story = "<p>The first sentence of the story is here, and it goes on for a while.</p><p>The second one ends it, after some more words.</p>"
    text = re.sub("<p>|</p>$", "", story).replace("</p>", "\n")
    nav, foot = "<nav><a href=x>Home</a></nav>", "<footer>All rights reserved by us.</footer>"
    for page in (f"<form id=aspnetForm>{nav}<article>{story}</article>{foot}</form>", f"<div class='site has-sidebar'>{nav}<div>{story}</div>{foot}</div>",
                 f"<form>{nav}<main>{story}</main></form>{foot * 9}",
                 f"<article>{story}</article><section id=comments><article>I liked this story a lot, thank you.</article></section>"):
        assert maintext.main_text(f"<html><body>{page}</body></html>") == text
    assert maintext.main_text(f"<div hidden><main>{story}</main></div>") == ""


def test_main_text_keeps_every_part_of_an_article():
    line = "<p>The first sentence of the story is here, and it goes on for a while.</p>"
    text = line[3:-4]
    for part, kept in (("<p><a href=x>All of it is a link</a></p>", "\nAll of it is a link"),
                       ("<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>", "\nOne\nTwo"),
                       ("<p class=form-factor>It is small.</p>", "\nIt is small."),
                       ("<p class='share-price'>Shares fell by a tenth.</p>", "\nShares fell by a tenth."),
                       ("<p>An <svg aria-hidden=true><title>icon</title><g><path d=x /></g></svg> icon <script>x()</script> here.</p>", "\nAn icon here."),
                       ("<div class=ad>Buy.</div><p><a href=x>Short</a></p><div class=ad>Buy.</div>", "\nShort"),
                       *((f"<div class={name}>Buy our things now, they are cheap.</div>", "") for name in (
                           "ad-slot", "share-buttons", "cookie-notice", "newsletter-signup", "adBanner", "related-articles"))):
        assert maintext.main_text(f"<body><nav><a href=x>Home</a></nav><article>{line}{part}{line}</article></body>") == f"{text}{kept}\n{text}", part


def test_main_text_of_a_page_of_a_few_words():
    assert maintext.main_text("<p>Hi.</p>") == "Hi."
    assert maintext.main_text("<nav>Home</nav><p>Hi.</p><p><a href=x>More</a></p><footer>Us</footer>") == "Hi."
    assert maintext.main_text("<ul><li>One <button>Buy<li>Two</ul>") == "One\nTwo"


def test_main_text_of_very_long_and_deep_pages():
    rng = random.Random(3)
    lines = [prose(rng, 30) + "." for _ in range(3000)]
    assert maintext.main_text("<article>" + "".join(f"<p>{x}" for x in lines) + "</article>") == "\n".join(lines)
    assert maintext.main_text("<div>" * 5000 + lines[0]) == lines[0]


def test_personal_data_is_found(spark):
    # Addresses and numbers made up for the test.
    texts = [None, "", "to a.b@mail.example.com, +1 (578) 555-6437 or 10.0.0.256 and 10.0.0.25", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "@x a@b @c.d 1.2.3 +12 3"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in personal.find(docs, personal.fit(docs)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0)]
    assert personal.redact(texts[2], rows[2].spans).startswith("to [email], [phone] or ")
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")


def test_personal_data_in_looser_forms_is_found(spark):
    # Addresses and numbers made up for the test.
    rng = random.Random(13)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} or write to {prose(rng, 1)}.x@mail.example.com" for _ in range(100)]
    texts += [f"call {number()} or write to {prose(rng, 1)} @ example.com" for _ in range(200)]
    texts += [f"item {rng.randrange(10 ** 15, 10 ** 16)} of 2024-05-{rng.randrange(10, 28)}, 3 @ 5.30" for _ in range(200)]
    docs = documents(spark, texts)
    kinds = {r.doc_id: re.sub("[^a-z,]", "", r.spans) for r in personal.find(docs, personal.fit(docs)).collect()}
    assert {kinds[i] for i in range(100, 300)} == {"email,phone"}
    assert not any("email" in kinds[i] or "phone" in kinds[i] for i in range(300, 500))


def test_nearest_vectors_match_a_full_sort(spark):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 90)] + [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0]), (92, [float("nan")] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:90]}
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert [(-r.score, r.vec_id) for r in got if r.query_id == q] == best


def test_blocks_of_vectors_are_not_broadcast(spark, capsys):
    vectors = spark.range(60).selectExpr("id vec_id", "array(id / 60, 1 - id / 60) embedding")
    topk.nearest(vectors, vectors.where("vec_id % 20 = 0"), 3).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_vectors_of_huge_components_have_the_largest_scores(spark):
    rows = [(0, [1e10, 1.0]), (1, [1e10, 2.0]), (2, [-1e300, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, score int")
    got = topk.nearest(vectors, vectors.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2 ** 63 - 1), (3, 64 * 64 * (10 ** 10 + 1)), (4, 0), (2, 1 - 2 ** 63)]


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    rng = random.Random(14)
    some = [prose(rng, 40) for _ in range(4)]
    rows = [(i, t, "a", None, 1, "x") for i, t in enumerate(some)] + [(1, some[1], "a", None, 1, "x")] * 2 + [(None, some[2], None, None, 1, "x")] * 2
    docs = spark.createDataFrame(rows, DOC)
    items = spark.createDataFrame([(1, some[3]), (1, some[3]), (None, some[0])], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 1), (2, None), (3, 0)], "doc_id long, toxic int")
    ids = sorted((r[0] for r in rows), key=repr)
    for name, result in (("toxicity", toxicity.score(docs, toxicity.train(docs, labels))), ("items", contamination.match_items(docs, items)),
                         ("fingerprints", simhash.near_duplicates(docs)), ("mixture", mixture.words_taken(docs)),
                         ("personal", personal.find(docs, personal.fit(docs))), ("repeats", suffixes.without_repeats(docs)),
                         ("lines", linechunks.without_repeated_chunks(docs))):
        assert sorted((r.doc_id for r in result.collect()), key=repr) == ids, name


def test_very_long_texts_are_read_to_their_end(spark):
    # An insult and an address made up for the test.
    rng = random.Random(15)
    item = prose(rng, 20, 10 ** 6)
    docs = documents(spark, [f"{prose(rng, 200_000)} {item} grobnik a.b@mail.example.com", *(prose(rng, 40) + " grobnik" * (i % 2) for i in range(100))])
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(1, 100)], "doc_id long, toxic int")
    found = contamination.match_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).where("doc_id = 0").first()
    assert (found.n_hit, found.contaminated) == (20, False)
    assert personal.find(docs, personal.fit(docs)).where("doc_id = 0").first().n_email == 1
    assert len(toxicity.score(docs, toxicity.train(docs, labels)).where("doc_id = 0").first().spans) == 1


def test_repeated_line_chunks_go(spark):
    rng = random.Random(8)
    passage = "\n".join(prose(rng, 6) for _ in range(40))
    texts = [None, "", "a\nb", *(f"{prose(rng, 5)}\n{passage}\n{prose(rng, 5)}" for _ in range(4))]
    rows = {r.doc_id: r for r in linechunks.without_repeated_chunks(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == texts[:4]
    assert all(rows[i].n_removed > 20 and rows[i].n_lines == 42 for i in (4, 5, 6))
    assert all(set(rows[i].text.split("\n")) <= set(texts[i].split("\n")) for i in (4, 5, 6))


def test_short_repeated_runs_of_lines_go_in_full(spark):
    rng = random.Random(12)
    for n in range(1, 6):
        passage = [prose(rng, 60 if n == 1 else 12) for _ in range(n)]
        own = [[prose(rng, 7) for _ in range(4)] for _ in range(3)]
        texts = ["\n".join([*x[:2], *passage, *x[2:]]) for x in own] + ["\n\n".join(passage), "short\n" + own[0][0]]
        rows = {r.doc_id: r for r in linechunks.without_repeated_chunks(documents(spark, texts)).collect()}
        assert [rows[i].text for i in range(5)] == [texts[0], *("\n".join(x) for x in own[1:]), "", texts[4]]
        assert [rows[i].n_removed for i in range(5)] == [0, n, n, 2 * n - 1, 0]


def test_repeated_lines_match_a_direct_search(spark):
    # Few different lines, so that runs of all lengths repeat within and across texts; some texts are copies.
    rng = random.Random(21)
    lines = [f"{w} line" for w in "abcdefghijklmnopqrstuvwxyz"] + ["x" * 120, "y" * 120]
    runs = [[rng.choice(lines) for _ in range(rng.randint(2, 12))] for _ in range(12)]
    bodies = [[x for _ in range(rng.randint(0, 4)) for x in (rng.choice(runs) if rng.random() < 0.6 else [f"{rng.random()}"])] for _ in range(60)]
    texts = [rng.choice(["", "\n \n"]) + "\n".join(x) for x in bodies + bodies[:5] + [["same"] * 50] * 2]
    seen, wanted = set(), []
    for text in texts:
        rows = [x for x in text.split("\n") if x.strip()]
        gone = set()
        for k, line in enumerate(rows):
            for run in ((line,), tuple(rows[k:k + 2])):
                if len(run) == 2 or len(line) >= 100:
                    if run in seen:
                        gone.update(range(k, k + len(run)))
                    seen.add(run)
        wanted.append([x for k, x in enumerate(rows) if k not in gone])
    got = {r.doc_id: r.text for r in linechunks.without_repeated_chunks(documents(spark, texts)).collect()}
    assert [[x for x in got[i].split("\n") if x.strip()] for i in range(len(texts))] == wanted


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rng = random.Random(22)
    common, own = ("\n".join(prose(rng, 8) for _ in range(6)) for _ in range(2))
    docs = spark.createDataFrame([(1, common), (2, common), (2, own)], "doc_id long, text string")
    assert sorted(r.text for r in linechunks.without_repeated_chunks(docs).collect()) == sorted([common, "", own])


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (simhash.near_duplicates(docs), contamination.match_items(docs, items), mixture.words_taken(docs), mixture.mixed(docs),
                   suffixes.without_repeats(docs), linechunks.without_repeated_chunks(docs), topk.nearest(vectors, vectors),
                   personal.find(docs, personal.fit(docs)), maintext.extract(spark.createDataFrame([], "page_id long, url string, html string")),
                   toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert result.count() == 0


def test_token_files_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    ids = "doc_id long, before long, n_tokens int, ids array<int>"
    for number, rows in ((99_999, [(1, 0, 2, [5, 2])]), (100_000, [(2, 0, 1, [2])]), (10_000, [(0, 0, 3, [7, 7, 2])])):
        spark.createDataFrame(rows, ids).coalesce(1).write.orc(str(tmp_path / str(number)))
        (made,) = (tmp_path / str(number)).glob("part-*.orc")
        (tmp_path / "all").mkdir(exist_ok=True)
        os.link(made, tmp_path / "all" / f"part-{number:05d}-x.orc")
    got = tokenfile.read_tokens(spark, str(tmp_path / "all")).collect()
    assert {r.doc_id: r.start for r in got} == {0: 0, 1: 3, 2: 5}


def test_addresses_may_have_any_number_of_leading_zeros():
    zeros = "0" * 5000
    assert personal.fixed_spans(f"{zeros}1.{zeros}.2.255") == [(1, 0, 10_008)]
    assert personal.fixed_spans(f"{zeros}1.2.3.256") == []


def test_long_texts_are_fitted_in_stretches():
    places = sorted(random.Random(1).sample(range(5000), 300))
    parts = list(toxicity.stretches(places, [float(p) for p in places], 5000, 1))
    assert [v for _, values, _, _ in parts for v in values] == places and max(len(v) for _, v, _, _ in parts) == 64
    assert sum(sum(between) + len(between) + after for between, _, after, _ in parts) == 5000
