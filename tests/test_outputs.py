"""What jobs leave behind: each row once after retries, replays and failed sends; versions that replace each other."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetflow.plans import batch
from fleetflow.plans.tables import Tables
from fleetflow.session import new_work_dir
from fleetflow.sinks import files
from fleetflow.sinks.device_table import DeviceTable
from fleetflow.sinks.delivery import TaskDelivery
from fleetflow.sources import hub
from fleetflow.sources.capture import write_segments, write_shares
from fleetflow.sources.hub import read_hub_stream
from fleetflow.sources.topic import envelope_headers, relayed_messages
from fleetflow.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def segments(spark, tiny_dir):
    """The hub capture in several files."""
    events = Tables(spark, tiny_dir).hub_events()
    return write_segments(events, os.path.join(new_work_dir(spark, "segments"), "log"), -(-events.count() // 3))


def test_an_audit_run_again_into_its_output_adds_nothing(spark, tiny_dir):
    out = new_work_dir(spark, "audit")
    first = batch.raw_message_audit(spark, tiny_dir, out).count()
    assert batch.raw_message_audit(spark, tiny_dir, out).count() == first > 0


def test_failed_sends_are_repeated_and_stop_nothing(spark, tiny_dir, segments):
    root, got, calls = new_work_dir(spark, "feed"), [], []

    def endpoint(events, batch_id):
        calls.append(batch_id)
        if len(calls) in (1, 3):
            raise ConnectionError("endpoint away")
        got.extend(events.collect())

    feed = jobs.dashboard_feed(spark, read_hub_stream(spark, segments, 1), endpoint, root, os.path.join(root, "progress"))
    want = rows(batch.dashboard_json(spark, tiny_dir))
    assert sorted(map(tuple, got), key=repr) == want == rows(feed.events())
    assert files.read_text(spark, os.path.join(feed.failed, files.list_children(spark, feed.failed)[0])) == "endpoint away"


def test_tasks_send_over_a_connection_each_and_repeat_only_what_failed(spark, tiny_dir, segments, tmp_path):
    """The first connection breaks after 10 events; files stand in for the dashboard."""
    folder, root = str(tmp_path), new_work_dir(spark, "delivery")

    def connect():
        import contextlib
        import json
        import os
        import uuid

        @contextlib.contextmanager
        def connection():
            try:
                os.close(os.open(os.path.join(folder, "broken"), os.O_CREAT | os.O_EXCL))
                left = 10
            except FileExistsError:
                left = None
            with open(os.path.join(folder, f"{uuid.uuid4().hex}.sent"), "w") as out:
                def send(event, body):
                    nonlocal left
                    if left == 0:
                        raise ConnectionError("line cut")
                    left = None if left is None else left - 1
                    out.write(json.dumps([event, body]) + "\n")

                yield send

        return connection()

    deliver = TaskDelivery(spark, os.path.join(root, "reports"), connect)
    feed = jobs.dashboard_feed(spark, read_hub_stream(spark, segments, 1), deliver, root, os.path.join(root, "progress"))
    sent = [[json.loads(line) for line in path.read_text().splitlines()] for path in tmp_path.glob("*.sent")]
    want = batch.dashboard_json(spark, tiny_dir).select("event", "body")
    assert sorted(map(tuple, sum(sent, []))) == sorted(map(tuple, want.collect()))
    assert 10 in map(len, sent) and all(sent)
    failures = [files.read_text(spark, os.path.join(feed.failed, x)) for x in files.list_children(spark, feed.failed)]
    assert failures == ["1 tasks did not deliver all their events: line cut"]


def test_a_rebuild_replaces_the_table(spark, tiny_dir):
    root = new_work_dir(spark, "table")
    table = DeviceTable(spark, root)
    table.write(spark.createDataFrame([(-5, "t", 1.0, 2.0, None, None, None, None)], table.schema))
    rebuilt = batch.replay_topic_rebuild(spark, tiny_dir, root)
    assert table.versions() == [1, 2] and rebuilt.where("deviceid = -5").count() == 0 and table.read(1).count() == 1
    latest = batch.topic_latest_per_device(spark, tiny_dir)
    assert rows(latest.select(rebuilt.columns)) == rows(rebuilt)


def test_a_second_resume_reads_nothing(spark, tiny_dir):
    state = new_work_dir(spark, "resume")
    assert batch.resume_ingest(spark, tiny_dir, state_dir=state).count() > 0
    assert batch.resume_ingest(spark, tiny_dir, state_dir=state).count() == 0


def test_each_device_is_in_one_clustered_file(spark, tiny_dir):
    found = batch.clustered_device_write(spark, tiny_dir)
    assert found.count() == Tables(spark, tiny_dir).readings().count()
    assert found.groupBy("deviceid").agg(F.countDistinct("_metadata.file_path").alias("n")).where("n > 1").count() == 0


def test_files_of_devices_are_written_without_a_sort(spark, tiny_dir):
    plan = batch.clustered(Tables(spark, tiny_dir).readings(), 3, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort ") == 1 and plan.index("hashpartitioning(deviceid") < plan.index("Sort ")


def test_a_backlog_is_drained_side_by_side_in_bounded_batches(spark, tiny_dir):
    root, events = new_work_dir(spark, "drain-test"), Tables(spark, tiny_dir).hub_events()
    log = write_shares(events, os.path.join(root, "log"), 150, 2, 2)
    queries = jobs.bounded_drain(spark, log, os.path.join(root, "table"), os.path.join(root, "progress"))
    read = [[p.numInputRows for p in q.recentProgress] for q in queries]
    assert len(read) == 2 and all(map(any, read))
    assert max(map(max, read)) <= 150 and sum(map(sum, read)) == events.count()
    found = DeviceTable(spark, os.path.join(root, "table")).read().select("deviceid", "timestamp", "latitude", "longitude")
    assert rows(found) == rows(batch.latest_per_device(spark, tiny_dir))


def test_batches_of_a_stream_are_bounded_by_bytes(spark, segments, monkeypatch):
    monkeypatch.setattr(hub, "MAX_BYTES", 1)
    root = new_work_dir(spark, "bytes")
    query = (read_hub_stream(spark, segments).writeStream.format("parquet").option("path", os.path.join(root, "out"))
             .option("checkpointLocation", os.path.join(root, "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    read = [p.numInputRows for p in query.recentProgress if p.numInputRows]
    assert len(read) == len([x for x in files.list_children(spark, segments) if x.endswith(".parquet")]) > 1
    assert sum(read) == spark.read.parquet(segments).count()


def test_relayed_records_bring_back_the_hub_event(spark, tiny_dir):
    events = Tables(spark, tiny_dir).hub_messages()
    records = events.select(envelope_headers().alias("headers"), F.col("payload").cast("binary").alias("record_value"))
    assert rows(relayed_messages(records)) == rows(events)


def test_stop_dwell_adds_up_the_stops(spark, tiny_dir):
    want = {}
    for r in batch.device_stop_points(spark, tiny_dir).collect():
        n, seconds = want.get(r.deviceid, (0, 0.0))
        want[r.deviceid] = n + 1, seconds + (r.end_time - r.start_time).total_seconds()
    got = {r.deviceid: (r.stops, r.dwell_seconds) for r in batch.stop_dwell_summary(spark, tiny_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_inputs_are_not_dealt_anew_before_parsing(spark, tiny_dir):
    plan = batch.latest_per_device(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan and plan.count("Exchange") == 1
