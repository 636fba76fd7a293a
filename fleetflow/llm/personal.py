"""Finding personal data: fixed patterns, and spans proposed by looser ones and chosen by boosted trees."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.boosting import BoostedTrees
from fleetflow.llm.tables import id_and_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind (its place in KINDS), start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never starts within a run of digits, so each run is looked at once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: High-recall proposals: addresses written out, and numbers in groups with or without a leading mark.
#: Addresses follow the limits of mail: 64 characters before the sign, 63 in each part of a name; names have up to six parts.
SPELT = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}|@) ?[A-Za-z0-9-]{1,63}"
                   r"(?: ?(?:\(dot\)|\[dot\]|\{dot\}|\.) ?[A-Za-z0-9-]{1,63}){1,5}", re.I)
NUMBER = re.compile(r"(?<![0-9A-Za-z.+])(?:\+ ?|\()?[0-9](?:[ ().\-/·]{0,2}[0-9]){6,24}(?![0-9A-Za-z])")
SIGNS = re.compile(r"@|\((?:at|dot)\)|\[(?:at|dot)\]|\{(?:at|dot)\}", re.I)
MARKS = re.compile(r"\((?:at|dot)\)|\[(?:at|dot)\]|\{(?:at|dot)\}", re.I)


#: Numbers in the form of a date or of an IP address.
NO_PHONE = re.compile(r"(?:19|20)[0-9]{2}([-/. ]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9]).*"
                      r"|(?:0?[1-9]|[12][0-9]|3[01])([-/.])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses: only the characters before an @ sign are looked at, not every word."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        last = match.end() if match else at + 1
        if match:
            found.append((start, last))
        at = text.find("@", last)
    return found


def fixed_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start."""
    digits = lambda m: sum(x.isdigit() for x in m.group())
    found = [(0, s, e) for s, e in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(x.lstrip("0")[:4] or 0) <= 255 for x in m.group().split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if 13 <= digits(m) <= 19 and luhn(re.sub("[ -]", "", m.group()))]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= digits(m) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; one place of a text can be proposed as several kinds."""
    found = [(0, *m.span()) for m in SPELT.finditer(text)] if SIGNS.search(text) else []
    for m in NUMBER.finditer(text):
        count = sum(x.isdigit() for x in m.group())
        found += [(2, *m.span())] if 13 <= count <= 19 else []
        found += [(3, *m.span())] if 7 <= count <= 15 else []
    return found


def described(text: str, span: Span) -> list[float]:
    """Format and context of a span as numbers."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
    plain = MARKS.sub(lambda m: "@" if "a" in m.group().lower() else ".", own).replace(" ", "") if kind == 0 else own
    digits = re.sub("[^0-9]", "", own)
    groups = [len(x) for x in re.findall("[0-9]+", own)] or [0]
    word = re.search(r"([^\W\d_]+)\W*$", before)
    return [kind, len(own), len(digits), len(groups), groups[0], max(groups), groups[-1], own.startswith("+"), "(" in own,
            own.count("-"), own.count("."), own.count(" "), luhn(digits) if digits else 0, plain.count("@") == 1,
            len(plain.rpartition(".")[2]) if kind == 0 else 0, bool(before[-1:].strip()), bool(after[:1].strip()),
            len(word.group(1)) if word else 0, before[-1:] in "=\"'#/", after[:1] in "%€$/\"'"]


def unmarked(text: str, span: Span) -> list[tuple[str, Span]]:
    """The same span as people also write it: a phone number without its plus sign or country code, an address with spaces or its signs written out."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - 24):start]
    if kind == 0:
        forms = {own.replace("@", " (at) ").replace(".", " (dot) "), own.replace("@", " @ ")}
    else:
        forms = {own.lstrip("+"), re.sub(r"^\+[0-9]{1,3}[ .-]+", "", own).lstrip("+")} if kind == 3 else set()
    return [(before + x + text[end:end + 2], (kind, len(before), len(before) + len(x))) for x in sorted(forms)]


def overlaps(a: Span, b: Span) -> bool:
    return a[1] < b[2] and b[1] < a[2]


def disproved(text: str, span: Span, fixed: list[Span]) -> bool:
    """Whether a check shows that a proposal is not what it is proposed as; all others may be genuine."""
    kind, own = span[0], text[span[1]:span[2]]
    if any(overlaps(span, x) and x[0] != kind for x in fixed):
        return True
    if kind == 0:
        return not re.search("[A-Za-z]{2}$", own)
    return not luhn(re.sub("[^0-9]", "", own)) if kind == 2 else bool(NO_PHONE.fullmatch(own))


def fit(docs: DataFrame, max_documents: int = 20_000, max_examples: int = 50_000) -> BoostedTrees:
    """Trees that tell personal data from look-alikes.

    They learn from up to ``max_documents`` texts with digits or @ signs, chosen by
    the hash of their ids. Spans of the fixed patterns are examples of personal data, as they stand and
    as people also write them; proposals that a check disproves are the counter-examples. The rest teach nothing. Of the different examples,
    up to ``max_examples`` are used, chosen by their hash.
    """
    def examples(batches):
        for batch in batches:
            rows, labels = [], []
            for text in batch.column(0).to_pylist():
                fixed = fixed_spans(text)
                for span in fixed:
                    forms = [(text, span), *unmarked(text, span)]
                    rows += [described(*x) for x in forms]
                    labels += [1] * len(forms)
                wrong = [x for x in proposals(text) if not any(overlaps(x, y) and x[0] == y[0] for y in fixed)
                         and disproved(text, x, fixed)]
                rows += [described(text, x) for x in wrong]
                labels += [0] * len(wrong)
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(map(float, x)) for x in rows], pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["x", "y"])

    texts = id_and_text(docs).where("text rlike '[0-9@]'")
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).distinct()
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text")
    found = (sample.mapInArrow(examples, "x array<double>, y int").groupBy("x", "y").count()
             .orderBy(F.xxhash64("x"), "y").limit(max_examples).collect())
    if not found:
        return BoostedTrees()
    return BoostedTrees().fit(np.array([r["x"] for r in found]), np.array([r["y"] for r in found]))


def find_spans(text: str, trees: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """The fixed spans of a text, and these together with the proposals that the trees accept.

    Proposals that overlap a fixed span or that a check disproves are left out; of those that overlap each other, the likeliest stays.
    """
    fixed = fixed_spans(text)
    loose = [x for x in proposals(text) if not any(overlaps(x, y) for y in fixed) and not disproved(text, x, fixed)] if trees.grown else []
    if not loose:
        return fixed, fixed
    chance = trees.predict(np.array([described(text, x) for x in loose], float))
    taken: list[Span] = []
    for i in np.argsort(-chance, kind="stable"):
        if chance[i] < trees.threshold:
            break
        if not any(overlaps(loose[i], x) for x in taken):
            taken.append(loose[i])
    return fixed, sorted(fixed + taken)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Personal data in every row of ``docs``, in code points with exclusive ends.

    Returns doc_id, the number of fixed spans of each kind (n_email, n_ip, n_card, n_phone), base_sha256 of
    the fixed spans as written by ``written``, and spans, all spans in the same form. Null and
    empty texts have none; rows that repeat give a row each.
    """
    def run(batches):
        for batch in batches:
            out = []
            for doc, text in zip(*(x.to_pylist() for x in batch.columns)):
                fixed, every = find_spans(text or "", trees)
                counts = [sum(x[0] == k for x in fixed) for k in range(4)]
                out.append((doc, *counts, hashlib.sha256(written(fixed).encode()).hexdigest(), written(every)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out) if out else [[]] * 7, kinds)],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: str) -> str:
    """``text`` with each span of ``spans`` (as ``written`` gives them) replaced by its kind in brackets."""
    parts = sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x))
    out, last = [], 0
    for start, end, kind in parts:
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(out) + text[last:]
