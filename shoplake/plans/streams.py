"""Streaming jobs replayed over the stored broker log.

Each job reads the log as a file stream, runs until everything available
has been processed (``availableNow``), and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.contracts import RECORD_SCHEMA, record_sources
from shoplake.session import configure, run_dir
from shoplake.sources.tables import read_table
from shoplake.streaming import increments, jobs, orders
from shoplake.streaming.topics import topic_source


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    # As a pattern the path may name one file or a folder of part files.
    return topic_source(spark, path=f"{base_dir}/event_messages.parque[t]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "stream-ingest")
    _run(jobs.start_ingest(_source(spark, base_dir), f"{run}/lake", f"{run}/checkpoint",
                           available_now=True))
    return jobs.read_landed_lines(spark, f"{run}/lake").select(
        "topic", "year", "month", "day", "hour", "value")


def stream_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "stream-validate")
    _run(jobs.start_validate(_source(spark, base_dir), f"{run}/lake", f"{run}/checkpoint",
                             available_now=True))
    return jobs.validation_results(spark, f"{run}/lake")


def stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "stream-counts")
    _run(jobs.start_counts(_source(spark, base_dir), f"{run}/counts", f"{run}/checkpoint",
                           available_now=True))
    return jobs.topic_counts(spark, f"{run}/counts")


def stream_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "stream-rates")
    _run(jobs.start_rates(_source(spark, base_dir), f"{run}/rates", f"{run}/checkpoint",
                          available_now=True))
    return jobs.window_counts(spark, f"{run}/rates").withColumn("rate", F.col("messages") / F.lit(60.0))


def stream_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish arriving events to a file-backed topic sink as a stream and read
    it back: one row per source message with its destination and text."""
    run = run_dir(spark, "stream-publish")
    _run(jobs.start_publish(_source(spark, base_dir), f"{run}/checkpoint", path=f"{run}/topics",
                            available_now=True))
    sent = spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/topics")
    return sent.select(*record_sources(), F.col("topic").alias("destination"), F.col("value").alias("message"))


def _landed(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three landed event tables as streams of their files."""
    configure(spark)
    return {name: spark.readStream.schema(read_table(spark, base_dir, name).schema).parquet(f"{base_dir}/{name}.parque[t]")
            for name in ("orders_placed", "orders_shipped", "page_views")}


def hourly_audits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of each day so far after every landed hour, from saved rule counts."""
    root = run_dir(spark, "hourly-audits")
    increments.update_audits(_landed(spark, base_dir), root)
    return increments.hourly_results(spark, root)


def incremental_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five reports as they stood after every landed day, from saved partial results."""
    root = run_dir(spark, "incremental-reports")
    increments.update_reports(_landed(spark, base_dir), root)
    return increments.read_reports(spark, root)


def stream_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every order is, from the landed orders and shipments read as streams."""
    run = run_dir(spark, "order-status")
    tables = _landed(spark, base_dir)
    _run(orders.start_order_status(tables["orders_placed"], tables["orders_shipped"], f"{run}/orders",
                                   f"{run}/checkpoint", available_now=True))
    return orders.order_status(spark, f"{run}/orders")
