"""Reports that follow an order through time: the page view before it and the
shipment after it.

A customer or a day may hold a large share of all rows. Rows are therefore
aggregated per order, or split by customer and hour, before anything is sorted,
and only one row per customer and hour is ever ordered over a whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import money_sum
from shoplake.functions.payload import parse_datetime
from shoplake.sources.lake import PARTITIONS

MICROS_PER_HOUR = 3_600_000_000


def _first_times(events: DataFrame) -> DataFrame:
    """The earliest readable event time of each order id."""
    return (events.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min(parse_datetime(F.col("timestamp"))).alias("first")))


def _ninetieth(waits: DataFrame) -> DataFrame:
    """(day, p90): per day the wait at position ceil(9n / 10) in ascending order.

    Counts per minute of waiting show in which minute that position lies, and
    only the waits of this minute are put in order.
    """
    counts = waits.groupBy("order_date", "wait").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("minute", F.floor(F.col("wait") / 60_000_000))
    day = Window.partitionBy("order_date")
    position = F.floor((F.sum("n").over(day) * 9 + 9) / 10)
    reached = F.sum("n").over(day.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    minutes = (counts.groupBy("order_date", "minute").agg(F.sum("n").alias("n"))
               .select("order_date", "minute", (position - reached + F.col("n")).alias("left"), "n")
               .where((F.col("left") >= 1) & (F.col("left") <= F.col("n"))).drop("n"))
    within = Window.partitionBy("order_date", "minute").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(minutes, ["order_date", "minute"])
            .withColumn("reached", F.sum("n").over(within))
            .where(F.col("reached") >= F.col("left"))
            .groupBy("order_date").agg(F.min("wait").alias("p90")))


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per day: orders placed, shipped and waiting, and hours to the first shipment.

    An order is a distinct non-null ``order_id``, placed at the earliest event
    time of its rows; orders without a readable time form the null day.
    Shipments of unknown orders are ignored and repeated rows change nothing.
    ``mean_hours`` and ``p90_hours`` cover the orders with both times, and are
    negative where a shipment is stamped before its order.
    """
    shipped = _first_times(shipments).select("order_id", F.col("first").alias("sent"), F.lit(True).alias("shipped"))
    placed = _first_times(orders).join(shipped, "order_id", "left").select(
        F.to_date("first").alias("order_date"), "shipped",
        (F.unix_micros("sent") - F.unix_micros("first")).alias("wait"))
    days = placed.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped").alias("shipped"),
        F.avg(F.col("wait").cast("decimal(20,0)")).cast("double").alias("mean"))
    late = _ninetieth(placed.where(F.col("wait").isNotNull()))
    return days.join(late, "order_date", "left").select(
        "order_date", "orders", "shipped", (F.col("orders") - F.col("shipped")).alias("waiting"),
        (F.col("mean") / MICROS_PER_HOUR).alias("mean_hours"), (F.col("p90") / MICROS_PER_HOUR).alias("p90_hours"))


def _hour(time: str) -> Column:
    return F.date_trunc("hour", time)


def sales_by_device(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Order lines, customers and revenue per device of the last page view before each line.

    The last view is the customer's latest at or before the line's event time,
    of whatever product; of several at one time the first device type counts,
    null last. Lines without a customer, a readable time or such a view go to
    the null device. Rows that differ in their landing hour alone count once.
    """
    lines = orders.drop(*PARTITIONS).distinct().select(
        "customer_id", parse_datetime(F.col("timestamp")).alias("at"), "price", "quantity")
    seen = (views.select("customer_id", parse_datetime(F.col("timestamp")).alias("at"), "device_type").dropna(
        subset=["customer_id", "at"]).groupBy("customer_id", "at").agg(F.min("device_type").alias("device_type"))
        # A view without a device is still a view, so the device is wrapped.
        .select("customer_id", "at", _hour("at").alias("hour"), F.struct("device_type").alias("view")))
    traceable = F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    dated = lines.where(traceable).withColumn("hour", _hour("at"))

    # What each customer had last seen when an hour began.
    hours = (seen.groupBy("customer_id", "hour").agg(F.max_by("view", "at").alias("view"))
             .unionByName(dated.select("customer_id", "hour").distinct(), allowMissingColumns=True)
             .groupBy("customer_id", "hour").agg(F.first("view", ignorenulls=True).alias("view")))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("customer_id", "hour", F.col("hour").alias("at"), F.lit(0).alias("turn"),
                           F.last("view", ignorenulls=True).over(earlier).alias("view"))

    # Within an hour: what was carried over, then views, then lines of the same time.
    events = (carried.unionByName(seen.withColumn("turn", F.lit(1)))
              .unionByName(dated.withColumn("turn", F.lit(2)), allowMissingColumns=True))
    so_far = (Window.partitionBy("customer_id", "hour").orderBy("at", "turn")
              .rowsBetween(Window.unboundedPreceding, 0))
    credited = (events.withColumn("view", F.last("view", ignorenulls=True).over(so_far)).where("turn = 2")
                .select("view.device_type", "customer_id", "price", "quantity"))
    others = lines.where(~traceable).select(F.lit(None).cast("string").alias("device_type"),
                                            "customer_id", "price", "quantity")
    return credited.unionByName(others).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("order_lines"), F.countDistinct("customer_id").alias("customers"),
        money_sum("price", "quantity").alias("revenue"))
