"""The operators applied to whole tables; each function takes (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import (contamination, jaccard, linechunks, maintext, mixture, personal, simhash, suffixes, tokenfile, topk,
                           toxicity, whitening)
from fleetflow.llm.tables import table
from fleetflow.session import new_work_dir


def held_out() -> Column:
    """Whether a document's labels are kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes of each document."""
    return mixture.words_taken(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    chain = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, chain).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, store the ids, and report each document as read back from the files."""
    return encode_and_read(table(spark, data_dir, "documents"))


def encode_and_read(docs: DataFrame) -> DataFrame:
    path = new_work_dir(docs.sparkSession, "tokens")
    tokenfile.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenfile.checksums(tokenfile.read_tokens(docs.sparkSession, path))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how much of them."""
    return contamination.match_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return maintext.extract(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of each twentieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return topk.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that stand in an earlier place too."""
    return linechunks.without_repeated_chunks(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in all documents."""
    docs = table(spark, data_dir, "documents")
    return personal.find(docs, personal.fit(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that also start earlier."""
    return suffixes.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along their four leading components, scaled to unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85% or more."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"))
