"""Reading tables of a data folder and writing intermediate results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import new_work_dir

#: Whether Spark deletes a query's shuffle files at its end rather than when the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs``, to be read by Python workers.

    From here on the session sends workers 4 MB of rows at a time (or one row),
    so that neither side of the exchange holds many long texts at once.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs no more than the reading task it ran. Spark deletes the shuffle
    files of the write once it is done, as nothing reads them again.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batches, rows: int = 256):
    """Arrow batches in pieces of up to ``rows`` rows, so that a task holds the Python objects of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
