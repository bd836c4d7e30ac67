"""Streams equal batch results, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shoplake.operators import contracts as C
from shoplake.sources.tables import read_messages, read_table
from shoplake.streaming import jobs
from shoplake.streaming.topics import topic_source


@pytest.fixture(scope="module")
def split_log(spark, sf_dir, scratch):
    """The stored log cut into three time-ordered files (copies included)."""
    folder = os.path.join(scratch, "log-parts")
    log = read_table(spark, sf_dir, "event_messages")
    ts = sorted(r.broker_ts for r in log.select("broker_ts").collect())
    cut1, cut2 = ts[len(ts) // 3], ts[2 * len(ts) // 3]
    parts = [log.filter(F.col("broker_ts") < cut1),
             log.filter((F.col("broker_ts") >= cut1) & (F.col("broker_ts") < cut2)),
             log.filter(F.col("broker_ts") >= cut2)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, f"log-part-{i}"))
    os.makedirs(folder, exist_ok=True)
    return folder, [os.path.join(scratch, f"log-part-{i}") for i in range(3)]


def _add(folder, part_dir, i):
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(part_dir, name), os.path.join(folder, f"part-{i}.parquet"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_and_validate_survive_restart(spark, sf_dir, scratch, split_log):
    folder, parts = split_log
    run = os.path.join(scratch, "stream-run")
    _add(folder, parts[0], 0)
    _add(folder, parts[1], 1)

    def src():
        return topic_source(spark, path=folder)

    _run(jobs.start_ingest(src(), f"{run}/lake", f"{run}/ck-ingest", available_now=True))
    _run(jobs.start_validate(src(), f"{run}/valid", f"{run}/ck-valid", available_now=True))
    _run(jobs.start_counts(src(), f"{run}/counts", f"{run}/ck-counts", available_now=True))
    _add(folder, parts[2], 2)
    for _ in range(2):  # the second pass finds nothing new
        _run(jobs.start_ingest(src(), f"{run}/lake", f"{run}/ck-ingest", available_now=True))
        _run(jobs.start_validate(src(), f"{run}/valid", f"{run}/ck-valid", available_now=True))
        _run(jobs.start_counts(src(), f"{run}/counts", f"{run}/ck-counts", available_now=True))

    msgs = read_messages(spark, sf_dir)
    landed = jobs.read_landed_lines(spark, f"{run}/lake")
    assert landed.count() == msgs.filter(F.col("value").isNotNull()).count()
    assert landed.select("value").exceptAll(
        msgs.filter(F.col("value").isNotNull()).select("value")).count() == 0

    results = {(r.topic, r.partition, r.offset): (r.destination, r.errors)
               for r in jobs.validation_results(spark, f"{run}/valid").collect()}
    events = msgs.filter(F.col("topic").isin(*C.BY_TOPIC))
    batch = {}
    for contract in C.CONTRACTS:
        for r in C.validate(events.filter(F.col("topic") == contract.topic), contract).collect():
            batch[(r.topic, r.partition, r.offset)] = (
                r.topic if r.valid else "orders.dlq", r.errors)
    assert results == batch

    counts = {r.topic: (r.messages, r.rejected)
              for r in jobs.topic_counts(spark, f"{run}/counts").collect()}
    want = {}
    for r in msgs.groupBy("topic").count().collect():
        rejected = sum(1 for k, v in batch.items() if k[0] == r.topic and v[0] == "orders.dlq")
        want[r.topic] = (r["count"], rejected)
    assert counts == want


def test_late_messages_and_part_files_are_kept(spark, scratch):
    """New messages 12 hours behind, arriving after a restart, count like all others."""
    folder, run = os.path.join(scratch, "late-log"), os.path.join(scratch, "late-run")
    # Made-up messages; every batch is one more part file, and one message is delivered twice.
    payload = '{"session_id": "s"}'
    for hour, partition in ((13, 0), (1, 1)):
        rows = [("page.views", partition, i, dt.datetime(2026, 3, 4, hour, i), payload) for i in range(10)]
        (spark.createDataFrame(rows + rows[:1], "topic string, partition int, offset long, broker_ts timestamp, value string")
         .coalesce(1).write.mode("append").parquet(folder))
        _run(jobs.start_ingest(topic_source(spark, path=folder), f"{run}/lake", f"{run}/a", available_now=True))
        _run(jobs.start_counts(topic_source(spark, path=folder), f"{run}/counts", f"{run}/b", available_now=True))
        _run(jobs.start_rates(topic_source(spark, path=folder), f"{run}/rates", f"{run}/c", available_now=True))
    assert jobs.read_landed_lines(spark, f"{run}/lake").count() == 20
    assert [r.messages for r in jobs.topic_counts(spark, f"{run}/counts").collect()] == [20]
    rates = jobs.window_counts(spark, f"{run}/rates")
    assert rates.agg(F.sum("messages")).first()[0] == 4 * 20


def test_stream_job_reads_a_folder_of_part_files(spark, small_dir, scratch):
    from shoplake.plans import streams
    base = os.path.join(scratch, "parts-base")
    read_table(spark, small_dir, "event_messages").repartition(3).write.parquet(f"{base}/event_messages.parquet")
    counts = {r.topic: r.messages for r in streams.stream_counts(spark, base).collect()}
    assert counts == {r.topic: r["count"] for r in read_messages(spark, small_dir).groupBy("topic").count().collect()}


def test_sliding_rates_match_batch(spark, sf_dir, scratch):
    run = os.path.join(scratch, "rates-run")
    src = topic_source(spark, path=sf_dir, file_glob="event_messages.parquet")
    _run(jobs.start_rates(src, f"{run}/rates", f"{run}/ck", available_now=True))
    got = {(r.window_start, r.topic): r.messages
           for r in jobs.window_counts(spark, f"{run}/rates").collect()}
    msgs = read_messages(spark, sf_dir)
    want = {(r.s, r.topic): r.n for r in
            msgs.groupBy(F.window("broker_ts", "1 minute", "15 seconds").start.alias("s"), "topic")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
    assert sum(got.values()) == 4 * msgs.count()


def test_stream_publish_matches_batch(spark, sf_dir, scratch):
    run = os.path.join(scratch, "publish-run")
    src = topic_source(spark, path=sf_dir, file_glob="event_messages.parquet")
    for _ in range(2):  # the second run finds nothing new to publish
        _run(jobs.start_publish(src, f"{run}/ck", path=f"{run}/topics", available_now=True))
    sent = spark.read.parquet(f"{run}/topics").select("topic", "value")
    batch = C.topic_records(read_messages(spark, sf_dir, tuple(C.BY_TOPIC))).select("topic", "value")
    assert sent.count() == batch.count()
    assert sent.exceptAll(batch).count() == 0 and batch.exceptAll(sent).count() == 0


def test_keys_are_forgotten_after_the_retention(spark, scratch, monkeypatch):
    """State stops growing once keys are older than the broker keeps messages."""
    folder, run = os.path.join(scratch, "short-log"), os.path.join(scratch, "short-run")
    monkeypatch.setattr(jobs.distinct_stream, "__defaults__", ("1 second",))
    held = []
    for first in range(0, 60, 10):  # made-up messages
        rows = [("page.views", 0, first + i, dt.datetime(2026, 3, 4), "{}") for i in range(10)]
        (spark.createDataFrame(rows, "topic string, partition int, offset long, broker_ts timestamp, value string")
         .coalesce(1).write.mode("append").parquet(folder))
        query = jobs.start_counts(topic_source(spark, path=folder), f"{run}/counts", f"{run}/a", available_now=True)
        _run(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        time.sleep(1.1)
    assert max(held) < 40 and [r.messages for r in jobs.topic_counts(spark, f"{run}/counts").collect()] == [60]
