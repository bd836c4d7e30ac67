"""Health-metric jobs over the stored logs under ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import contracts as C
from shoplake.operators import metrics as M
from shoplake.session import configure
from shoplake.sources.tables import DLQ_TOPIC, EVENT_TOPICS, read_messages, read_table


def _validity(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return C.validate_all(read_messages(spark, base_dir, EVENT_TOPICS))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def produced_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.produced_rate(_validity(spark, base_dir))


def consumed_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return M.consumed_rate(read_messages(spark, base_dir, columns=("broker_ts",)))


def throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return M.throughput(C.validate_all(read_messages(spark, base_dir), other_topics=True))


def failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.failure_rate(_validity(spark, base_dir))


def valid_vs_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.valid_vs_invalid(_validity(spark, base_dir))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.quality_score(_validity(spark, base_dir))


def event_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.event_totals(_validity(spark, base_dir), _table(spark, base_dir, "lake_writes"))


def dlq_size(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return M.dlq_size(read_messages(spark, base_dir, (DLQ_TOPIC,), columns=("broker_ts",)))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.redelivered_messages(_table(spark, base_dir, "event_messages"))


def write_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.write_rate(_table(spark, base_dir, "lake_writes"))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latency_histogram(_table(spark, base_dir, "lake_writes"))


def latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latency_quantiles(_table(spark, base_dir, "lake_writes"))


def write_latency_approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.write_latency_approx_quantiles(_table(spark, base_dir, "lake_writes"))


def lake_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.lake_inventory(_table(spark, base_dir, "lake_writes"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.consumer_lag(_table(spark, base_dir, "lag_samples"))


def consumer_lag_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.consumer_lag_by_topic(_table(spark, base_dir, "lag_samples"))


def consumer_lag_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.consumer_lag_alerts(_table(spark, base_dir, "group_offsets"))


def active_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.active_topics(_table(spark, base_dir, "lag_samples"))


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.counter_rate(_table(spark, base_dir, "metric_samples"))


def partition_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return M.partition_paths(read_messages(spark, base_dir, columns=("broker_ts",)))


def landing_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.landing_lateness({n: _table(spark, base_dir, n)
                               for n in ("orders_placed", "orders_shipped", "page_views")})


def health_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every health metric value labelled green, yellow or red."""
    minutes = M.validity_by_minute(_validity(spark, base_dir))
    lag = consumer_lag(spark, base_dir)
    by_topic = consumer_lag_by_topic(spark, base_dir)
    rows = [
        M.health_rows("lag_partition", F.col("ts"),
                      F.concat_ws(":", "consumer_group", "topic", F.col("partition").cast("string")),
                      F.col("lag"), lag),
        M.health_rows("lag_topic", F.col("ts"), F.concat_ws(":", "consumer_group", "topic"), F.col("lag"), by_topic),
        M.health_rows("quality_score", F.col("window_start"), None, F.col("score"),
                      M.quality_score_from_minutes(minutes)),
        M.health_rows("write_p99", F.col("window_start"), None, F.col("p99"),
                      latency_quantiles(spark, base_dir)),
        M.health_rows("dlq_total", F.col("hour_start"), None, F.col("total"),
                      dlq_size(spark, base_dir)),
        M.health_rows("failures", F.col("window_start"), F.col("event_type"),
                      F.col("failures_per_minute"), M.failure_rate_from_minutes(minutes)),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return M.label_health(out)


def dlq_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dlq_reasons(_table(spark, base_dir, "dead_letters"))
