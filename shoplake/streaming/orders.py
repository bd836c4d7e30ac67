"""A live table with one row per order, from placing to shipping.

Order lines and shipments arrive in any order, so what is known of an order id is
kept as streaming state, shipments without an order included. Each micro-batch
saves the orders that it changed under ``batch=<id>`` (a retried batch overwrites its
own folder), and the latest row of an order is its status. A batch thus costs by
what arrived, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.money import money_sum
from shoplake.functions.payload import parse_datetime
from shoplake.sources.replacement import PARTITIONS
from shoplake.streaming.jobs import read_increments, save_increments, start_stream, use_state_store

STATUS = ("order_id string, lines long, amount double, placed_at timestamp, shipments long, "
          "shipped_at timestamp, tracking_numbers array<string>")


def _distinct_events(rows: DataFrame) -> DataFrame:
    """Rows with an order id, copies that landed in other hours left out.

    A copy may land at any later time, so the state holds a digest of every row.
    """
    events = rows.drop(*PARTITIONS)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*events.columns)), 256))
    return events.where("order_id != ''").withColumn("_row", digest).dropDuplicates(["_row"])


def order_changes(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """What is known of each order id so far. ``lines`` is 0 for shipments without an order."""
    def side(rows: DataFrame, placed: bool, **columns: Column) -> DataFrame:
        columns = {"quantity": F.lit(None).cast("int"), "price": F.lit(None).cast("double"),
                   "tracking_number": F.lit(None).cast("string")} | columns
        return _distinct_events(rows).select("order_id", F.lit(placed).alias("placed"),
                                             parse_datetime(F.col("timestamp")).alias("time"),
                                             *[c.alias(n) for n, c in columns.items()])

    both = side(orders, True, quantity=F.col("quantity"), price=F.col("price")).union(
        side(shipments, False, tracking_number=F.col("tracking_number")))
    return both.groupBy("order_id").agg(
        F.count_if("placed").alias("lines"), money_sum("price", "quantity").alias("amount"),
        F.min(F.when(F.col("placed"), F.col("time"))).alias("placed_at"),
        F.count_if(~F.col("placed")).alias("shipments"),
        F.min(F.when(~F.col("placed"), F.col("time"))).alias("shipped_at"),
        F.sort_array(F.collect_set("tracking_number")).alias("tracking_numbers"))


def start_order_status(orders: DataFrame, shipments: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the status table ``out`` up to date from both streams; ``order_status`` reads it."""
    use_state_store(orders.sparkSession)
    return start_stream(order_changes(orders, shipments), checkpoint, mode="update", name="order-status",
                        foreach_batch=save_increments(out, lambda changed: changed), **trigger)


def order_status(spark: SparkSession, out: str) -> DataFrame:
    """The latest row of every order that was placed."""
    saved = read_increments(spark, out, f"{STATUS}, batch long")
    columns = [c for c in saved.columns if c not in ("order_id", "batch")]
    return (saved.groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("latest"))
            .select("order_id", "latest.*").where("lines > 0"))
