"""Business reports over the landed order, shipment and page-view tables.

Each report covers all history (no date filter) and counts every stored row,
redelivered copies and unparseable all-null rows included; text keys are
compared exactly and a null key forms its own group. Money is summed as an
exact decimal (see ``functions.money``), so results do not depend on row order.

Scale notes: every report is a hash aggregation, which Spark runs as a
map-side partial aggregate, a shuffle of one row per key per task, and a final
merge, so a hot key (one customer or product with a third of all rows) is
collapsed inside each task before it reaches the shuffle. Distinct counts are
planned as a second aggregation keyed by (group, value), which spreads a hot
group over many reducers. Top-k reports use ``orderBy(...).limit(k)``, which
Spark plans as a per-partition top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import exact_part, money_mean, money_sum, other_part, total


def _desc(col: str) -> Column:
    return F.col(col).desc_nulls_last()


def order_volume_daily(orders: DataFrame) -> DataFrame:
    """Per event date (first ten characters of the timestamp text) and category:
    order lines, revenue and mean price, newest date first.

    The date is cut from the text rather than parsed, so an offset in the text
    never moves an order to another day.
    """
    return (orders
            .groupBy(F.substring("timestamp", 1, 10).alias("order_date"), "category")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 money_sum("price", "quantity").alias("revenue"),
                 money_mean("price").alias("avg_price"))
            .orderBy(_desc("order_date")))


def product_performance(orders: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` (product, category) pairs by revenue, ties by the pair."""
    return (orders
            .groupBy("product_id", "category")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units_sold"),
                 money_sum("price", "quantity").alias("revenue"),
                 money_mean("price").alias("avg_price"))
            .orderBy(_desc("revenue"), F.col("product_id").asc_nulls_last(),
                     F.col("category").asc_nulls_last())
            .limit(top))


def _customer_orders(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.countDistinct("order_id").alias("total_orders"),
                 F.sum(exact_part("price", "quantity")).alias("order_value"),
                 F.sum(other_part("price", "quantity")).alias("other_value")))


def _customer_views(views: DataFrame) -> DataFrame:
    # A null customer id never matches in the join, so drop it before the
    # shuffle instead of carrying it to the join.
    return (views.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("view_rows"),
                 F.count("session_id").alias("session_views"),
                 F.countDistinct("session_id").alias("sessions")))


def customer_behavior(orders: DataFrame, views: DataFrame, top: int = 500,
                      fan_out: bool = True) -> DataFrame:
    """Top ``top`` customers by value from orders left-joined to page views.

    With ``fan_out`` (the default) the totals are those of the literal join of
    every order row to every matching view row: the order value is counted
    once per matching view and every view once per order row. Distinct counts
    are unaffected by the join. Without ``fan_out`` the totals are the true ones.

    The literal join emits n * m rows for a customer with n orders and m views,
    which for a hot customer is quadratic; here both sides are aggregated to one
    row per customer first and the fan-out is applied arithmetically, so the
    join is between two per-customer tables and emits one row per customer.
    """
    joined = _customer_orders(orders).join(_customer_views(views), "customer_id", "left")
    return (customer_totals(joined, fan_out=fan_out)
            .orderBy(_desc("lifetime_value"), F.col("customer_id").asc_nulls_last())
            .limit(top))


def customer_totals(customers: DataFrame, *keep: str, fan_out: bool = True) -> DataFrame:
    """Order value and page views from one row of sums per customer; see ``customer_behavior``."""
    view_rows = F.coalesce(F.col("view_rows"), F.lit(0))
    session_views = F.coalesce(F.col("session_views"), F.lit(0))
    if fan_out:
        times = F.greatest(view_rows, F.lit(1))
        value = total(F.col("order_value") * times.cast("decimal(20,0)"), F.col("other_value") * times)
        page_views = F.col("order_rows") * session_views
    else:
        value = total(F.col("order_value"), F.col("other_value"))
        page_views = session_views
    return customers.select(*keep, "customer_id", "total_orders", value.alias("lifetime_value"),
                            F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
                            page_views.cast("long").alias("page_views"))


def customer_value(orders: DataFrame, views: DataFrame, top: int = 500) -> DataFrame:
    """Top customers by true order value, free of the join's inflation."""
    return customer_behavior(orders, views, top=top, fan_out=False)


def device_breakdown(views: DataFrame) -> DataFrame:
    """Views, distinct sessions and distinct customers per device type."""
    return (views.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct("customer_id").alias("unique_customers")))


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Shipment rows and distinct orders per carrier, busiest first."""
    return (shipments.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.countDistinct("order_id").alias("unique_orders"))
            .orderBy(_desc("shipments")))


def order_count(orders: DataFrame) -> DataFrame:
    """Number of stored order rows."""
    return orders.agg(F.count(F.lit(1)).alias("count"))


def category_summary(orders: DataFrame) -> DataFrame:
    """Rows and mean price per category, largest category first."""
    return (orders.groupBy("category")
            .agg(F.count(F.lit(1)).alias("cnt"), money_mean("price").alias("avg_price"))
            .orderBy(_desc("cnt")))


def device_counts(views: DataFrame) -> DataFrame:
    """Views per device type."""
    return views.groupBy("device_type").agg(F.count(F.lit(1)).alias("count"))


def union_by_name(orders: DataFrame, shipments: DataFrame, views: DataFrame) -> DataFrame:
    """The three event tables stacked by column name; absent columns are null."""
    return (orders.unionByName(shipments, allowMissingColumns=True)
            .unionByName(views, allowMissingColumns=True))


def approx_distinct_counts(df: DataFrame, key: str, columns: dict[str, str],
                           lg_k: int = 14) -> DataFrame:
    """Rows and distinct non-null values of each column per ``key`` group.

    Theta sketches count exactly up to 2**``lg_k`` values and estimate beyond,
    with a relative standard error of about 1 / 2**(lg_k / 2), 0.8% for the
    default. They are partial aggregates of bounded size, so a hot group costs
    no more shuffle than a cold one. ``columns`` maps output names to input
    columns.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).alias(out) for out, c in columns.items()])


def device_breakdown_approx(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """Device breakdown with sketch-based distinct counts for very large tables.

    View counts are exact; session and customer counts have a relative
    standard error under 1% and are exact for small groups. The sketches are
    order-independent and mergeable.
    """
    counts = approx_distinct_counts(
        views, "device_type", {"sessions": "session_id", "unique_customers": "customer_id"},
        lg_k=lg_k)
    return counts.select("device_type", F.col("_rows").alias("view_count"),
                         F.col("sessions").cast("long"),
                         F.col("unique_customers").cast("long"))
