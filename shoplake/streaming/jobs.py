"""Streaming jobs: ingest, validate-and-route, running counts and sliding rates.

Every job remembers the keys (topic, partition, offset) of the messages it has
read for as long as the broker could deliver them again, so a message delivered
twice counts once and a new one counts however late it arrives. Progress and keys live
in the checkpoint, so a stopped job resumes without loss or repeats. File sinks are
exactly-once through their commit log. Counts need no state: each micro-batch saves
those of its own new messages under ``batch=<id>`` (a retried batch overwrites its
own folder), and readers add them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import contracts as C
from shoplake.operators.metrics import hour_partitions
from shoplake.sources.files import exists
from shoplake.sources.lake import clustered, read_landed
from shoplake.sources.replacement import PARTITIONS
from shoplake.sources.tables import DLQ_TOPIC, MESSAGE_KEY

#: How long the broker keeps messages; later it can't deliver a copy.
RETENTION = "7 days"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession) -> None:
    # RocksDB keeps large de-duplication and window state off the JVM heap.
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def distinct_stream(messages: DataFrame, retention: str = RETENTION) -> DataFrame:
    """Drop redelivered copies and nothing else.

    Keys are forgotten once a message was read longer than ``retention`` ago. That is measured
    from the time of reading, not by the message's own time, so a first delivery is never too
    late, such as those of a partition that was down.
    """
    return (messages.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", retention)
            .dropDuplicatesWithinWatermark(list(MESSAGE_KEY)).drop("_read_at"))


def start_stream(df: DataFrame, checkpoint: str, *, fmt: str | None = None, path: str | None = None,
           partition_by: tuple[str, ...] = (), mode: str = "append", foreach_batch=None,
           available_now: bool = False, interval: str = "30 seconds",
           name: str | None = None, max_records_per_file: int = 1_000_000,
           options: dict[str, str] | None = None) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .option("maxRecordsPerFile", max_records_per_file).options(**(options or {})))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt).start(path)


def start_ingest(messages: DataFrame, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land every distinct message payload verbatim under its topic and the
    UTC hour of its arrival; null payloads land nothing. No event-time
    watermark decides where a row lands: late events land in arrival order."""
    use_state_store(messages.sparkSession)
    rows = clustered(distinct_stream(messages).filter(F.col("value").isNotNull())
                      .select("value", "topic", "partition", "offset",
                              *[c.alias(n) for n, c in hour_partitions("broker_ts").items()]))
    return start_stream(rows, checkpoint, fmt="text", path=root, partition_by=("topic", *PARTITIONS),
                  name="ingest", **trigger)


def start_validate(messages: DataFrame, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Validate arriving events and land each as a line under its destination
    topic: valid events typed under their own topic, rejects as dead-letter
    records under the DLQ topic, all in one exactly-once file sink."""
    use_state_store(messages.sparkSession)
    lines = C.routed_lines(distinct_stream(messages))
    rows = clustered(lines.select(F.col("line").alias("value"), F.col("destination").alias("topic"),
                                   "partition", "offset",
                                   *[c.alias(n) for n, c in hour_partitions("broker_ts").items()]))
    return start_stream(rows, checkpoint, fmt="text", path=root, partition_by=("topic", *PARTITIONS),
                  name="validate", **trigger)


def save_increments(path: str, summarize: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: ``summarize`` of the batch's rows under ``batch=<id>``."""
    def write(rows: DataFrame, batch_id: int) -> None:
        summarize(rows).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_increments(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the batches saved; no rows where none ran."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def start_counts(messages: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Message and reject counts per topic (DLQ messages are never rejects); ``topic_counts`` reads them."""
    use_state_store(messages.sparkSession)

    def count(batch: DataFrame) -> DataFrame:
        routed = C.routed_lines(batch).select("topic", (F.col("destination") == DLQ_TOPIC).alias("rejected"))
        dlq = batch.filter(F.col("topic") == DLQ_TOPIC).select("topic", F.lit(False).alias("rejected"))
        return routed.unionByName(dlq).groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if("rejected").alias("rejected"))

    return start_stream(distinct_stream(messages), checkpoint, foreach_batch=save_increments(out, count),
                        name="counts", **trigger)


def topic_counts(spark: SparkSession, out: str) -> DataFrame:
    """Messages and rejects per topic so far."""
    return read_increments(spark, out, "topic string, messages long, rejected long").groupBy("topic").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"))


def start_rates(messages: DataFrame, out: str, checkpoint: str, width: str = "1 minute",
                slide: str = "15 seconds", **trigger) -> StreamingQuery:
    """Messages per topic in sliding windows of broker time; ``window_counts`` reads them."""
    use_state_store(messages.sparkSession)

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("broker_ts", width, slide).start.alias("window_start"), "topic").agg(
            F.count(F.lit(1)).alias("messages"))

    return start_stream(distinct_stream(messages), checkpoint, foreach_batch=save_increments(out, count),
                        name="rates", **trigger)


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Messages per window and topic so far. Late messages are part of them, so a
    window is final once no more can arrive."""
    return read_increments(spark, out, "window_start timestamp, topic string, messages long").groupBy(
        "window_start", "topic").agg(F.sum("messages").alias("messages"))


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines a file sink committed, with topic and partition values as text.
    Reading the sink's root uses its commit log, so files of unfinished
    batches are never seen."""
    return read_landed(spark, root)


def validation_results(spark: SparkSession, root: str) -> DataFrame:
    """Per landed message: source coordinates, destination and failed fields."""
    meta = F.from_json("value", "source_topic string, source_partition int, source_offset long, "
                                "failed_fields array<string>")
    return (read_landed_lines(spark, root).select(meta.alias("m"), F.col("topic").alias("destination"))
            .select(F.col("m.source_topic").alias("topic"), F.col("m.source_partition").alias("partition"),
                    F.col("m.source_offset").alias("offset"), "destination",
                    F.coalesce(F.col("m.failed_fields"), F.array().cast("array<string>")).alias("errors")))


def start_publish(messages: DataFrame, checkpoint: str, *, kafka: dict[str, str] | None = None,
                  path: str | None = None, **trigger) -> StreamingQuery:
    """Validate arriving events and publish each once: valid events as JSON to
    their own topic, rejects as dead-letter records to the DLQ topic, unkeyed,
    with the source coordinates as record headers. With ``kafka`` options the
    records go to the broker; otherwise to Parquet under ``path``, one folder
    per destination topic. Progress is checkpointed, so a restart publishes
    nothing twice from the file sink and resumes where the broker sink left off.
    """
    use_state_store(messages.sparkSession)
    records = C.topic_records(distinct_stream(messages)).select("topic", "value", "headers")
    if kafka:
        return start_stream(records, checkpoint, fmt="kafka", options=kafka, name="publish", **trigger)
    return start_stream(records, checkpoint, fmt="parquet", path=path, partition_by=("topic",),
                  name="publish", **trigger)
