"""Health metrics: worked examples, SQL statements and laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from support import assert_same, duck
from shoplake.operators import metrics as M
from shoplake.operators import metrics_sql as S
from shoplake.plans import metrics as J

T0 = dt.datetime(2026, 3, 4, 12, 0, 0)

SQL_CASES = [
    (J.consumed_rate, S.CONSUMED_RATE_SQL),
    (J.dlq_size, S.DLQ_SIZE_SQL),
    (J.redelivered_messages, S.REDELIVERED_MESSAGES_SQL),
    (J.write_rate, S.WRITE_RATE_SQL),
    (J.latency_histogram, S.LATENCY_HISTOGRAM_SQL),
    (J.consumer_lag, S.CONSUMER_LAG_SQL),
    (J.consumer_lag_by_topic, S.CONSUMER_LAG_BY_TOPIC_SQL),
    (J.active_topics, S.ACTIVE_TOPICS_SQL),
    (J.counter_rate, S.COUNTER_RATE_SQL),
    (J.partition_paths, S.PARTITION_PATHS_SQL),
    (J.lake_inventory, S.LAKE_INVENTORY_SQL),
    (J.dlq_reasons, S.DLQ_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    cols, rows = duck(base, sql)
    assert_same(job(spark, base), cols, rows)


def _validity(spark, valid_flags, start=T0, step=1):
    rows = [("orders.placed", 0, i, start + dt.timedelta(seconds=i * step), v, "order_placed")
            for i, v in enumerate(valid_flags)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                       "broker_ts timestamp, valid boolean, event_type string")


def test_quality_score_example(spark):
    out = M.quality_score(_validity(spark, [True] * 297 + [False] * 3)).collect()
    assert len(out) == 1 and round(out[0].score, 4) == 98.9901
    one = M.quality_score(_validity(spark, [True])).collect()[0]
    assert round(one.score, 2) == 97.09


def test_latency_quantile_example(spark):
    writes = spark.createDataFrame([(T0, "t", s) for s in (0.02, 0.04, 0.04, 0.2)],
                                   "written_at timestamp, topic string, seconds double")
    r = M.latency_quantiles(writes).collect()[0]
    assert (round(r.p50, 6), round(r.p95, 6), round(r.p99, 6)) == (0.0375, 0.22, 0.244)
    slow = spark.createDataFrame([(T0, "t", 20.0)], "written_at timestamp, topic string, seconds double")
    assert M.latency_quantiles(slow).collect()[0].p99 == 10.0


def test_histogram_is_cumulative(spark, sf_dir):
    counts = [r.cumulative_count for r in J.latency_histogram(spark, sf_dir).collect()]
    assert counts == sorted(counts) and len(counts) == 15


def test_counter_rate_example(spark):
    samples = spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=15 * i), "p", "i", "m", None, None, None, float(v))
         for i, v in enumerate((100, 130, 10, 40))],
        "ts timestamp, job string, instance string, metric string, topic string, "
        "event_type string, le string, value double")
    r = M.counter_rate(samples).collect()[0]
    assert r.increase == 70.0 and round(r.rate, 4) == 1.5556


def test_rates_fall_into_their_minutes(spark):
    # 60 valid and 30 rejected events, one each second from 12:00:15 on.
    events = _validity(spark, [True] * 60 + [False] * 30, T0 + dt.timedelta(seconds=15))
    first, second = T0, T0 + dt.timedelta(minutes=1)
    assert sorted(map(tuple, M.produced_rate(events).collect())) == [
        (first, "orders.placed", 0.75), (second, "orders.placed", 0.25)]
    assert list(map(tuple, M.failure_rate(events).collect())) == [(second, "order_placed", 30.0)]
    assert sorted(map(tuple, M.valid_vs_invalid(events).collect())) == [(first, 0.75, 0.0), (second, 0.25, 0.5)]
    dead = events.limit(15).select("topic", "partition", "offset", "broker_ts",
                                   F.lit(None).cast("boolean").alias("valid"), "event_type")
    assert sorted(map(tuple, M.throughput(events.unionByName(dead)).collect())) == [
        (first, 0.75, 1.0), (second, 0.25, 0.75)]


def test_lag_alerts(spark):
    def samples(topic, lags):
        return [(T0 + dt.timedelta(seconds=15 * i), "g", topic, 0, 5, 5 + lag) for i, lag in enumerate(lags)]

    rows = samples("a", [900, 1000, 12000, 999, 1500]) + samples("b", [0, 999]) + samples("c", [10000])
    df = spark.createDataFrame(rows + rows[:3], "ts timestamp, consumer_group string, topic string, "
                                                "partition long, committed_offset long, end_offset long")
    at = [T0 + dt.timedelta(seconds=15 * i) for i in range(5)]
    got = sorted(tuple(r)[1:] for r in M.consumer_lag_alerts(df).collect())
    assert got == [("a", 0, at[1], at[3], 12000, "red"), ("a", 0, at[4], None, 1500, "yellow"),
                   ("c", 0, at[0], None, 10000, "red")]


def test_dlq_size_never_decreases(spark, sf_dir):
    rows = J.dlq_size(spark, sf_dir).orderBy("hour_start").collect()
    totals = [r.total for r in rows]
    assert totals == sorted(totals)
    from shoplake.sources.tables import read_messages
    assert totals[-1] == read_messages(spark, sf_dir, ("orders.dlq",)).count()


def test_rates_agree_with_totals(spark, sf_dir):
    produced = sum(r.rate for r in J.produced_rate(spark, sf_dir).collect()) * 60
    totals = J.event_totals(spark, sf_dir).collect()[0]
    assert round(produced) == totals.produced
    failed = sum(r.failures_per_minute for r in J.failure_rate(spark, sf_dir).collect())
    assert round(failed) == totals.failed
    vi = J.valid_vs_invalid(spark, sf_dir).collect()
    assert round(sum(r.valid_per_second for r in vi) * 60) == totals.produced
    tp = J.throughput(spark, sf_dir).collect()
    assert round(sum(r.produced_per_second for r in tp) * 60) == totals.produced


def test_approx_quantiles_rank_error(spark, sf_dir):
    from shoplake.sources.tables import read_table
    writes = read_table(spark, sf_dir, "lake_writes").filter(F.col("seconds").isNotNull())
    by_topic = {}
    for r in writes.select("topic", "seconds").collect():
        by_topic.setdefault(r.topic, []).append(r.seconds)
    for r in J.write_latency_approx_quantiles(spark, sf_dir).collect():
        values = sorted(by_topic[r.topic])
        n = len(values)
        assert r.writes == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9


def test_health_labels(spark):
    rows = spark.createDataFrame(
        [("lag_partition", 999.0), ("lag_partition", 1000.0), ("lag_partition", 10000.0),
         ("quality_score", 94.9), ("quality_score", 95.0), ("quality_score", 99.0),
         ("write_p99", 0.5), ("write_p99", 5.0), ("dlq_total", 0.0), ("dlq_total", 1.0)],
        "metric string, value double")
    got = [r.s for r in rows.select(M.health_status(F.col("metric"), F.col("value")).alias("s")).collect()]
    assert got == ["green", "yellow", "red", "red", "yellow", "green", "green", "red", "green", "red"]


def test_landing_lateness_example(spark):
    landed = spark.createDataFrame(
        [(t, "2026", "03", "04", "12") for t in (
            "2026-03-04T11:59:30", "2026-03-04T12:00:00", "2026-03-04T12:30:00+02:00",
            "2026-03-04T10:00:00 Europe/Paris", None)],
        "timestamp string, year string, month string, day string, hour string")
    (row,) = M.landing_lateness({"page_views": landed}).collect()
    assert (row.rows, row.unparsed, row.late_rows, row.max_delay_seconds) == (5, 2, 2, 5400.0)


def test_landing_lateness_counts_rows(spark, sf_dir):
    from shoplake.sources.tables import read_table
    out = J.landing_lateness(spark, sf_dir).collect()
    for name in ("orders_placed", "orders_shipped", "page_views"):
        assert sum(r.rows for r in out if r.table_name == name) == read_table(spark, sf_dir, name).count()
    assert all((r.late_rows == 0) == (r.max_delay_seconds is None) for r in out)


def test_dlq_reasons_example(spark):
    # Made-up dead-letter records, one with an echoed input item.
    rows = [("order_placed", "2 validation errors for order_placed; price: must be greater than 0; "
                             "category: not an allowed value"),
            ("order_placed", "1 validation error for order_placed; price: must be greater than 0; "
                             'input: {"note": "x"}'),
            (None, None)]
    df = spark.createDataFrame(rows, "event_type string, error string")
    got = {(r.field, r.reason): r.records for r in M.dlq_reasons(df).collect()}
    assert got == {("price", "must be greater than 0"): 2, ("category", "not an allowed value"): 1}


def test_health_rows_equal_the_metrics(spark, sf_dir):
    health = J.health_status(spark, sf_dir)
    score = {r.window_start: r.score for r in J.quality_score(spark, sf_dir).collect()}
    got = {r.at: r.value for r in health.filter("metric = 'quality_score'").collect()}
    assert got.keys() == score.keys()
    assert all(abs(got[k] - score[k]) < 1e-9 for k in got)
    fails = {(r.window_start, r.event_type): r.failures_per_minute
             for r in J.failure_rate(spark, sf_dir).collect()}
    got = {(r.at, r.series): r.value for r in health.filter("metric = 'failures'").collect()}
    assert got == fails


def test_lag_series_name_their_group(spark, sf_dir, tmp_path):
    """Two groups that read one topic keep rows of their own."""
    import os

    from shoplake.sources.tables import read_table
    for name in ("event_messages", "lake_writes"):
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    lags = read_table(spark, sf_dir, "lag_samples").limit(500)
    lags.union(lags.withColumn("consumer_group", F.lit("second"))).write.parquet(str(tmp_path / "lag_samples.parquet"))
    rows = J.health_status(spark, str(tmp_path)).where("metric LIKE 'lag%'").collect()
    assert len({(r.metric, r.at, r.series) for r in rows}) == len(rows)
    want = {f"{r.consumer_group}:{r.topic}:{r.partition}" for r in J.consumer_lag(spark, str(tmp_path)).collect()}
    assert {r.series for r in rows if r.metric == "lag_partition"} == want and any(s.startswith("second:") for s in want)
