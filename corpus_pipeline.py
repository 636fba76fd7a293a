"""Turn raw documents into a tokenised training mix, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a table, which is written to
the shared work folder and read again as the next stage's documents. All stages
but the last return the columns of ``documents``.

Null and empty texts are clean; as near-duplicates of each other one of them stays, and the mix takes no words
of it, so it goes. Ids are taken as unique; rows with a null id go in the mix. An empty table gives an empty table.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from fleetflow.llm import contamination, mixture, simhash, toxicity
from fleetflow.llm.queries import encode_and_read
from fleetflow.llm.tables import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn toxicity from the labels and leave out the documents predicted toxic."""
    return toxicity.without_toxic(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that benchmark items contaminate."""
    return contamination.without_items(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for."""
    return mixture.mixed(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the documents as token ids and report each as read back from the files."""
    return encode_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mixture", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's table over the documents of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
