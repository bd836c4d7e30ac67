"""Topic sources and sinks for Structured Streaming.

With a broker the source is Spark's Kafka reader, subscribed to the topics
and starting from the earliest offset on the first run (the checkpoint holds
the position afterwards). Without one, a folder of message files with the
same columns stands in for the topics, so the same jobs run on recorded logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import ALL_TOPICS

MESSAGE_SCHEMA = "topic string, partition int, offset long, broker_ts timestamp, value string"


def topic_source(spark: SparkSession, topics: tuple[str, ...] = ALL_TOPICS, *,
                 kafka: dict[str, str] | None = None, path: str | None = None,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 min_records_per_batch: int | None = None,
                 max_batch_delay: str | None = None) -> DataFrame:
    """A stream of ``topic, partition, offset, broker_ts, value`` rows.

    ``kafka`` holds connector options (at least ``kafka.bootstrap.servers``);
    otherwise ``path`` is a folder of Parquet message files (``file_glob``
    picks files by name). Payload bytes are decoded as UTF-8.

    Size-or-time batching: with a broker, a micro-batch waits until
    ``min_records_per_batch`` records are available or ``max_batch_delay``
    has passed (the pipeline's "500 records or 30 seconds"); raise both at
    scale to avoid small files.
    """
    if kafka:
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest"))
        if min_records_per_batch:
            reader = reader.option("minOffsetsPerTrigger", min_records_per_batch)
        if max_batch_delay:
            reader = reader.option("maxTriggerDelay", max_batch_delay)
        raw = reader.options(**kafka).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).filter(F.col("topic").isin(*topics))


def topic_sink(records: DataFrame, kafka: dict[str, str], checkpoint: str):
    """Publish ``topic, value`` rows (unkeyed) to the broker."""
    return (records.select("topic", "value").writeStream.format("kafka")
            .options(**kafka).option("checkpointLocation", checkpoint).start())
