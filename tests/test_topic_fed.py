"""The job fed from a topic that already has records: same table as a direct merge, also after restarts."""

import os

from pyspark.sql import functions as F

from fleetflow.operators.framing import readings
from fleetflow.plans import batch
from fleetflow.plans.tables import Tables
from fleetflow.schema import DEVICE_TABLE_SCHEMA
from fleetflow.session import new_work_dir
from fleetflow.sinks.device_table import TopicFedTable
from fleetflow.sources.capture import write_segments
from fleetflow.sources.hub import read_hub_stream
from fleetflow.sources.topic import read_topic_stream
from fleetflow.streaming import jobs

COLUMNS = DEVICE_TABLE_SCHEMA.fieldNames()


def direct_table(spark, data_dir):
    """Per device the candidate of greatest arrival key, then relayed before retained before stored."""
    t = Tables(spark, data_dir)
    candidates = [(r, rank) for df, rank in ((t.device_data(), 0), (readings(t.topic_messages()), 1),
                                             (readings(batch.resume_ingest(spark, data_dir)), 2))
                  for r in df.select(*COLUMNS).collect()]
    best = {}
    for r, rank in candidates:
        key = [*((v is not None, v) for v in r[4:]), rank]
        if r.deviceid not in best or key > best[r.deviceid][0]:
            best[r.deviceid] = key, tuple(r)
    return sorted((row for _, row in best.values()), key=lambda r: r[0])


def rows(table):
    return sorted(map(tuple, table.select(*COLUMNS).collect()), key=lambda r: r[0])


def test_a_restart_between_relay_and_ingestion_goes_on(spark, tiny_dir):
    t, root = Tables(spark, tiny_dir), new_work_dir(spark, "topic-restart")
    log = write_segments(t.hub_events(), os.path.join(root, "log"), -(-t.hub_events().count() // 4))
    files = sorted(name for name in os.listdir(log) if name.endswith(".parquet"))
    hub = os.path.join(root, "hub")
    os.mkdir(hub)

    def arrive(names):
        for name in names:
            os.link(os.path.join(log, name), os.path.join(hub, name))

    def stream():
        return read_hub_stream(spark, hub, 1)

    arrive(files[:2])
    # The relay ran, and the job was stopped before the loader started.
    jobs.relay(spark, jobs.outstanding(stream(), t.consumer_offsets()), os.path.join(root, "topic"), os.path.join(root, "_relay_progress"), trigger=None)
    arrive(files[2:])
    for _ in range(2):
        outputs = jobs.topic_fed_job(spark, stream(), t.consumer_offsets(), read_topic_stream(spark, t.path("topic_records")), t.device_data(), root)
    assert rows(TopicFedTable(spark, outputs.table).read()) == direct_table(spark, tiny_dir)


def test_equal_keys_prefer_relayed_records_in_any_order(spark):
    root = new_work_dir(spark, "ties")
    reading = "deviceid int, timestamp string, latitude double, longitude double, arrived_at timestamp, part int, msg_offset long, pos int, relayed boolean"
    one = spark.createDataFrame([(1, "old", 0.0, 0.0, None, 0, 5, 0, False)], reading).withColumn("arrived_at", F.lit("2026-01-01").cast("timestamp"))
    two = one.withColumn("timestamp", F.lit("new")).withColumn("relayed", F.lit(True))
    for n, order in enumerate(((one, two), (two, one), (one.union(two),))):
        table = TopicFedTable(spark, os.path.join(root, str(n)))
        table.initialize(one.withColumn("timestamp", F.lit("stored")))
        for readings_ in order:
            table.merge(readings_)
        assert table.read().first()["timestamp"] == "new"
