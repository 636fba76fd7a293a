"""Sending dashboard events from the tasks of a job, with an account of what was delivered."""

import os
import uuid
from typing import Callable, ContextManager, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.sinks import files
from fleetflow.sinks.outputs import EVENT_KEY

REPORT_SCHEMA = "part int, msg_offset long, pos int, error string"


class DeliveryError(Exception):
    """Some events of a batch were not delivered."""


class TaskDelivery:
    """An endpoint for the dashboard feed that sends from the tasks, each over one connection of its own.

    ``connect`` is called in every task that has events. It returns a context manager that
    gives a function, which sends one event: ``send(event, body)``. It is pickled, so
    it should read credentials where it runs.

    Tasks report under ``root`` which events they delivered. If a connection fails, its task reports the
    error and leaves its other events, while the other tasks go on; the batch then counts as failed, and
    sending it again sends only what no report names. Events of a task that was lost before it
    could report are sent again, so delivery is at least once. Each task sends in the order of the hub.
    """

    def __init__(self, spark: SparkSession, root: str, connect: Callable[[], ContextManager[Callable[[str, str], None]]]):
        self.spark, self.root, self.connect = spark, root, connect

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        """Send the events of a batch that are not delivered yet; raise an error if any remain."""
        waiting = events.join(self.delivered(batch_id), list(EVENT_KEY), "left_anti").select(*EVENT_KEY, "event", "body")
        path, connect = os.path.join(self._folder(batch_id), f"try={uuid.uuid4().hex}"), self.connect
        waiting.sortWithinPartitions(*EVENT_KEY).mapInArrow(lambda x: send_all(x, connect), REPORT_SCHEMA).write.parquet(path)
        failed = self.spark.read.schema(REPORT_SCHEMA).parquet(path).where("error is not null").agg(
            F.count("*").alias("tasks"), F.min("error").alias("error")).first()
        if failed.tasks:
            raise DeliveryError(f"{failed.tasks} tasks did not deliver all their events: {failed.error}")

    def delivered(self, batch_id: int) -> DataFrame:
        """The keys of the events of a batch that were delivered so far."""
        tries = [os.path.dirname(x) for x in files.matching(self.spark, os.path.join(self._folder(batch_id), "try=*", "_SUCCESS"))]
        reports = self.spark.read.schema(REPORT_SCHEMA).parquet(*tries) if tries else self.spark.createDataFrame([], REPORT_SCHEMA)
        return reports.where("error is null").select(*EVENT_KEY)

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch={batch_id:09d}")


def send_all(batches: Iterator[pa.RecordBatch], connect) -> Iterator[pa.RecordBatch]:
    """Send a task's events over one connection; report those delivered, and the error that ended it."""
    names = [*EVENT_KEY, "error"]
    batches = (x for x in batches if x.num_rows)
    batch, sent = next(batches, None), 0
    if batch is None:
        return

    def report() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.nulls(batch.num_rows, pa.string())], names).slice(0, sent)

    try:
        with connect() as send:
            while batch is not None:
                for event, body in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                    send(event, body)
                    sent += 1
                yield report()
                batch, sent = next(batches, None), 0
    except Exception as err:  # whatever the connection raises
        if sent:
            yield report()
        yield pa.RecordBatch.from_pylist([{"error": str(err) or type(err).__name__}], pa.schema(
            [("part", pa.int32()), ("msg_offset", pa.int64()), ("pos", pa.int32()), ("error", pa.string())]))
