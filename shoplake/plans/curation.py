"""Clean event tables from the landed lake: one row per event, typed and filed by event date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.payload import parse_datetime
from shoplake.session import configure, run_dir
from shoplake.sources.lake import TABLE_COLUMNS
from shoplake.sources.replacement import PARTITIONS
from shoplake.sources.tables import read_table

EVENT_TABLES = ("orders_placed", "orders_shipped", "page_views")
QUARANTINE = "quarantine"
#: Columns of all curated tables together; ``event_date`` is the partition column.
CURATED = ("event_date date, event_time timestamp, copies long, event_type string, order_id string, customer_id string, "
           "product_id string, category string, quantity int, price double, carrier string, tracking_number string, "
           "estimated_delivery timestamp, session_id string, page_url string, device_type string")


def _events(landed: DataFrame) -> DataFrame:
    """One row per distinct event with ``copies``, the number of its landed rows."""
    columns = [c for c in landed.columns if c not in PARTITIONS]
    return landed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def curate(landed: dict[str, DataFrame], root: str) -> None:
    """Write each landed table to ``{root}/{name}``, and what can't be dated to ``{root}/quarantine``.

    Rows that are equal in all event columns are one event, whatever hour they
    landed in. Its time is its ``timestamp`` in UTC and its date decides the
    folder, so late events lie with the others of their day. Rows without a
    readable time keep their columns as they are. A rerun replaces all tables.

    Whether a time can be read is settled before rows are grouped, so each row is
    shuffled once for grouping and once to its date. Spark then splits large dates and merges
    small ones to files of even size.
    """
    set_aside = []
    for name, rows in landed.items():
        dated = parse_datetime(F.col("timestamp"))
        set_aside.append(_events(rows.where(dated.isNull())).withColumn("table_name", F.lit(name)))
        events = _events(rows.where(dated.isNotNull())).withColumn("event_time", dated).drop("timestamp")
        if "estimated_delivery" in events.columns:
            events = events.withColumn("estimated_delivery", parse_datetime(F.col("estimated_delivery")))
        (events.withColumn("event_date", F.to_date("event_time")).hint("rebalance", "event_date")
         .write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/{name}"))
    (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), set_aside)
     .write.mode("overwrite").partitionBy("table_name").parquet(f"{root}/{QUARANTINE}"))


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """All curated tables in one, with ``table_name``; columns that a table lacks are null."""
    tables = [spark.read.schema(CURATED).parquet(f"{root}/{name}").select(F.lit(name).alias("table_name"), "*")
              for name in EVENT_TABLES]
    order = ["table_name", *[c.split()[0] for c in CURATED.split(", ")]]
    return reduce(DataFrame.union, [t.select(order) for t in tables])


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows set aside, each with its table and number of copies."""
    columns = {n: t for name in EVENT_TABLES for n, t in TABLE_COLUMNS[name][1]}
    schema = ", ".join(f"`{n}` {t}" for n, t in columns.items())
    return spark.read.schema(f"{schema}, copies long, table_name string").parquet(f"{root}/{QUARANTINE}")


def curate_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the three stored event tables and read the result back."""
    configure(spark)
    root = run_dir(spark, "curated")
    curate({name: read_table(spark, base_dir, name) for name in EVENT_TABLES}, root)
    return read_curated(spark, root)
