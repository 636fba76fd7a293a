"""Writing documents as token ids to ORC files, and reading them back."""

import codecs
import re
import sys
import zlib
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.tables import id_and_text
from fleetflow.llm.tables import pieces as small_batches

STORED = "doc_id long, before long, n_tokens int, ids array<int>"
#: Latin letters, all of them letters in every version of Unicode.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
SPLIT = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[int, str]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with a byte-level tokenizer, and remembers each word's ids.

    Such a tokenizer never joins what stands before a single space with the space
    or what follows it, so a text's ids are those of its words, each with the space
    before it. New words of many texts are encoded together: a token that begins
    with a space begins a word. Texts with other runs of white space are cut only
    where a single space stands between two other characters.
    """

    def __init__(self, path: str, most: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        letters = byte_letters()
        self.letters, self.space = "".join(letters[b] for b in range(256)), letters[32]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(self.space)]] = True
        #: Ids of words (with the space before them) as bytes of 32-bit integers, and those remembered before the last clearing.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, path: str) -> "Encoder":
        """This worker process's encoder for a tokenizer file; later tasks know the words of earlier ones."""
        kept = sys.modules.setdefault("token_encoders", ModuleType("token_encoders")).__dict__
        if path not in kept:
            kept[path] = cls(path)
        return kept[path]

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def tokens_of_letters(self, text: str) -> list[int]:
        """Ids of words of letters, which need no splitting rules."""
        spelt = codecs.charmap_decode(text.encode(), "strict", self.letters)[0]
        return [t.id for t in self.tokenizer.model.tokenize(spelt)]

    def tokens_of_any(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def remember(self, words: list[str], tokens, together: int = 32) -> None:
        """Encode ``words`` some at a time, and cut the ids where a word begins."""
        for start in range(0, len(words), together):
            some = words[start:start + together]
            ids = np.array(tokens(" " + " ".join(some)), "<i4")
            cuts = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(some, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def learn(self, words: set[str]) -> None:
        """Know all of ``words`` but those that are empty, hold a space or have white space at an end."""
        if len(self.known) >= self.most:
            self.older, self.known, self.tails = self.known, {}, {}
        of_letters, others, composed = set(), [], []
        for word in words.difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            elif word.isascii() and word.isalpha():
                of_letters.add(word)
            elif word and " " not in word and not (word[0].isspace() or word[-1].isspace()):
                head = LETTERS.match(word)
                end = head.end() if head else 0
                if end == len(word):
                    of_letters.add(word)
                elif not end or word[end].isalpha():
                    others.append(word)
                else:
                    composed.append((word, word[:end], word[end:]))
        of_letters.update(head for _, head, _ in composed if head not in self.known)
        self.remember(list(of_letters), self.tokens_of_letters)
        self.remember(others, self.tokens_of_any)
        for word, head, tail in composed:
            if tail not in self.tails:
                self.tails[tail] = self.plain(tail)
            self.known[word] = self.known[head] + self.tails[tail]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        cut = [(x or "").split(" ") for x in texts]
        self.learn(set().union(*cut))
        return [np.frombuffer(self.joined(x, words) if x else b"", "<i4") for x, words in zip(texts, cut)]

    def joined(self, text: str, words: list[str]) -> bytes:
        first = words[0]
        if first and not first[-1].isspace():
            try:
                return self.plain(first) + b"".join(map(self.known.__getitem__, words[1:]))
            except KeyError:
                pass
        first, *rest = SPLIT.split(text)
        self.learn(set(rest))
        return self.plain(first) + b"".join(self.known[x] if x in self.known else self.plain(" " + x) for x in rest)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the token ids of every row of ``docs`` to ORC files in ``path``.

    ``tokenizer`` is the file of a byte-level tokenizer; ``end_id`` is appended to
    each document. Rows stand in ascending order of doc_id (null first, ties by
    text) within and across files. Null and empty texts have the end id alone.

    ORC's run-length encoding packs the integers; its row indexes and the Bloom
    filters on doc_id let a reader skip stripes, and stripes are read in parallel.
    Besides the ids, each row keeps their number and how many the file holds before it.
    """
    def encoded(batches):
        encoder, before = Encoder.of_worker(tokenizer), 0
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            ids = [np.append(x, np.int32(end_id)) for start, stop in pieces(np.array([len(x or "") for x in texts]), 1_000_000)
                   for x in encoder.encode(texts[start:stop])]
            sizes = np.array([len(x) for x in ids], np.int64)
            ends = np.cumsum(sizes)
            for start, stop in pieces(sizes):
                offsets = np.concatenate([[0], ends[start:stop] - (ends[start - 1] if start else 0)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(before + ends[start:stop] - sizes[start:stop]),
                     pa.array(sizes[start:stop].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids[start:stop])))],
                    ["doc_id", "before", "n_tokens", "ids"])
            before += int(ends[-1]) if len(ends) else 0

    (id_and_text(docs)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encoded, STORED)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path))


def pieces(sizes: np.ndarray, most: int = 4_000_000):
    """Ranges of rows whose sizes add up to ``most`` or less, or one row."""
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, ids."""
    rows = spark.read.schema(STORED).orc(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    # Tasks number their files; as text, the names of 100,000 files and more are out of order.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    # One row for each task that wrote: small beside any of the files.
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), F.col("n_tokens").cast("long"), "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the ids replaced by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    def run(batches):
        for batch in batches:
            ids = batch.column(3)
            data, ends = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[s:e].data) for s, e in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
