"""Incremental reads driven by consumer-group commits."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators.quality import latest_commits
from fleetflow.schema import CONSUMER_OFFSETS_SCHEMA
from fleetflow.sinks import files


def _commit_log(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "commits")
    if not files.exists(spark, path):
        return spark.createDataFrame([], CONSUMER_OFFSETS_SCHEMA)
    return spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(path)


def resume(spark: SparkSession, messages: DataFrame, offsets: DataFrame, root: str,
           group: str = "relay-main", source: str = "hub") -> DataFrame:
    """Events of ``messages`` at or above the group's committed offset per partition.

    The start of a partition is the offset of the group's latest commit (ties:
    greater offset), even if it moved backwards; a partition without a commit
    starts at its smallest offset. After writing the events, commits the next
    offset per partition to this job's log, so a second run reads nothing.
    """
    history = offsets.unionByName(_commit_log(spark, root))
    starts = (latest_commits(history.where((F.col("consumer_group") == group)
                                           & (F.col("source") == source)))
              .select("part", F.col("committed_offset").alias("_start")))
    todo = (messages.join(starts, "part", "left")
            .where(F.col("_start").isNull() | (F.col("msg_offset") >= F.col("_start")))
            .drop("_start"))
    run = len([n for n in files.list_children(spark, root) if n.startswith("run=")])
    out = os.path.join(root, f"run={run:06d}")
    todo.write.parquet(out)
    done = spark.read.parquet(out)
    commits = (done.groupBy("part").agg((F.max("msg_offset") + 1).alias("committed_offset"))
               .select(F.lit(group).alias("consumer_group"), F.lit(source).alias("source"), "part",
                       "committed_offset", F.current_timestamp().alias("committed_at")))
    commits.write.mode("append").parquet(os.path.join(root, "commits"))
    return done
