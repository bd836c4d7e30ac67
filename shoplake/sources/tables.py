"""Reading the stored tables and the broker message log.

Tables live as one Parquet data set per name under a base folder
(``{base}/{name}.parquet``). Reads are lazy, so Catalyst pushes filters and
column selections of every query down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TOPICS = ("orders.placed", "orders.shipped", "page.views")
DLQ_TOPIC = "orders.dlq"
ALL_TOPICS = EVENT_TOPICS + (DLQ_TOPIC,)

# Columns that identify one broker message; copies of a message share them.
MESSAGE_KEY = ("topic", "partition", "offset")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_messages(messages: DataFrame, topics: tuple[str, ...] | None = None,
                      columns: tuple[str, ...] | None = None) -> DataFrame:
    """Broker messages with redelivered copies removed.

    A message is identified by (topic, partition, offset) and its copies are
    identical rows, so a plain ``distinct`` over the key and any other
    columns keeps exactly one row per message. That is planned as a hash
    aggregation with map-side partial de-duplication; keeping one row per
    key with ``dropDuplicates`` instead would carry the payload text in an
    aggregation buffer, which Spark can only run as a sort of the whole log.
    ``columns`` limits the extra columns to those a job needs, so the scan
    reads and the shuffle moves nothing else (the payload is the bulk of a
    message). The topic filter is applied first so that it reaches the scan.
    """
    if topics is not None:
        messages = messages.filter(F.col("topic").isin(list(topics)))
    if columns is not None:
        messages = messages.select(*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY])
    return messages.distinct()


def read_messages(spark: SparkSession, base_dir: str,
                  topics: tuple[str, ...] | None = None,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct messages of the stored broker log, optionally of some topics
    and with only some columns besides the message key."""
    return distinct_messages(read_table(spark, base_dir, "event_messages"), topics, columns)
