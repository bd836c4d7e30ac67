"""What customers look at and buy, product by product, and unusual numbers of landed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.payload import parse_datetime


def _named(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


#: Pairs of products that one task forms or counts, about.
PAIRS_PER_TASK = 500_000


def also_bought(orders: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others that most of its buyers also bought, ties by the other's id.

    Orders are reduced to one row per customer and product first, so a customer counts once
    however often they buy, and products meet through their customers only. There are as many
    tasks as the pairs need, and the pairs of a customer with very many products are formed by several.
    """
    bought = orders.where(_named("customer_id") & _named("product_id")).select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    own_pairs = lambda products: products * products / 2
    pairs = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(own_pairs(F.col("n")))).first()[0] or 0
    tasks = 1 + int(pairs // PAIRS_PER_TASK)
    products = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    dealt = bought.withColumn("pieces", F.ceil(own_pairs(products) / PAIRS_PER_TASK).cast("int"))
    one = dealt.select("customer_id", "product_id", F.pmod(F.xxhash64("product_id"), "pieces").cast("int").alias("piece"))
    other = dealt.select("customer_id", F.col("product_id").alias("other_product_id"),
                         F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    place, pair = ["customer_id", "piece"], ["product_id", "other_product_id"]
    # Each pair is counted in one direction and then listed in both.
    counts = (one.repartition(tasks, *place).join(other.repartition(tasks, *place), place)
              .where("product_id < other_product_id").select(*pair).repartition(tasks, *pair)
              .groupBy(*pair).agg(F.count(F.lit(1)).alias("customers")))
    both = counts.union(counts.select("other_product_id", "product_id", "customers"))
    order = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    best = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return best.join(buyers, "product_id").select(
        "product_id", "position", "other_product_id", "customers", (F.col("customers") / F.col("buyers")).alias("share"))


def product_conversion(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per product who viewed it, who bought it, and who bought it after a view of theirs.

    A customer converted if their last order of the product is not earlier than their first view of
    it, so one row per product and customer settles everything. Rows without a customer only
    make their product known.
    """
    time = parse_datetime(F.col("timestamp"))
    none = F.lit(None).cast("timestamp")
    side = lambda rows, viewed: rows.where("product_id IS NOT NULL").select(
        "product_id", F.when(_named("customer_id"), F.col("customer_id")).alias("customer_id"), F.lit(viewed).alias("viewed"),
        (time if viewed else none).alias("view_time"), (none if viewed else time).alias("order_time"))
    pairs = side(views, True).union(side(orders, False)).groupBy("product_id", "customer_id").agg(
        F.bool_or("viewed").alias("viewed"), F.bool_or(~F.col("viewed")).alias("bought"),
        (F.max("order_time") >= F.min("view_time")).alias("converted"))
    known = F.col("customer_id").isNotNull()
    counts = pairs.groupBy("product_id").agg(*[
        F.count_if(known & F.col(c)).alias(n) for c, n in (("viewed", "viewers"), ("bought", "buyers"), ("converted", "converted"))])
    return counts.withColumn("conversion", F.try_divide(F.col("converted"), F.col("viewers")))


def unusual_volume(tables: dict[str, DataFrame]) -> DataFrame:
    """Landed rows of each table and hour beside the median of the same hour on all other days.

    Hours without rows count as 0, from the first to the last hour that any table has. Rows whose
    folder names no hour are left out. Only counts per hour are compared, so the tables are read once.
    """
    hour = F.try_to_timestamp(F.concat_ws(" ", F.concat_ws("-", "year", "month", "day"), "hour"), F.lit("yyyy-MM-dd HH"))
    counts = None
    for name, rows in tables.items():
        one = (rows.where("year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL")
               .groupBy(F.lit(name).alias("table_name"), hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("rows")))
        counts = one if counts is None else counts.union(one)
    counts = counts.where("hour_start IS NOT NULL")
    span = (counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
            .select(F.explode(F.array(*map(F.lit, tables))).alias("table_name"), "hour_start"))
    filled = span.join(counts, ["table_name", "hour_start"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    same = Window.partitionBy("table_name", F.hour("hour_start"))
    days = filled.withColumn("_all", F.sort_array(F.collect_list("rows").over(same)))
    # The sorted counts of the other days are all counts but this hour's own.
    own, others = F.array_position("_all", F.col("rows")) - 1, F.size("_all") - 1
    at = lambda i: F.get("_all", F.when(i < own, i).otherwise(i + 1).cast("int"))
    usual = F.when(others > 0, (at(F.floor((others - 1) / 2)) + at(F.floor(others / 2))) / 2)
    return days.withColumn("usual", usual).select(
        "table_name", "hour_start", "rows", "usual", F.try_divide(F.col("rows"), F.col("usual")).alias("ratio"))
