"""Audits and reports that read only what has landed since their last run.

Each landed table is followed as a stream of files. A run reads the new ones and saves
partial results: counts and sums by landing hour or day, and values with the first day they
were seen. Partial results add up in any order, so late rows and differently cut runs
give the same outcome, and everything reported comes from them alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.money import exact_part, other_part, total
from shoplake.operators import quality as Q
from shoplake.operators.reports import customer_totals
from shoplake.sources.replacement import PARTITIONS
from shoplake.streaming.jobs import read_increments, save_increments, start_stream


def follow(rows: DataFrame, summarize, root: str, name: str) -> None:
    """Save ``summarize`` of all new rows of the stream ``rows`` under ``{root}/partial/{name}``."""
    query = start_stream(rows, f"{root}/checkpoint/{name}", available_now=True,
                         foreach_batch=save_increments(f"{root}/partial/{name}", summarize))
    query.awaitTermination()


# ---- hourly audits ------------------------------------------------------------------

_RULE = ("expectation_type", "column")
_COUNTS = ("element_count", "missing_count", "unexpected_count")
_RULE_COUNTS = ", ".join([*(f"{c} string" for c in (*PARTITIONS, "suite", *_RULE)), "success boolean",
                          *(f"{c} long" for c in _COUNTS)])


def update_audits(tables: dict[str, DataFrame], root: str) -> None:
    """Count what each rule finds among the new rows of each table, by landing hour."""
    for name, rows in tables.items():
        suite = Q.SUITES[name]
        follow(rows, lambda batch: Q.evaluate(batch, suite, PARTITIONS).drop("unexpected_percent"), root, name)


def hourly_results(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's result over its day up to and including every hour that holds rows.

    ``run_date`` is the hour. Rows whose hour isn't known are in no audit.
    """
    counts = reduce(DataFrame.unionByName, [
        read_increments(spark, f"{root}/partial/{name}", _RULE_COUNTS) for name in Q.SUITES]).dropna(subset=PARTITIONS)
    hours = counts.groupBy(*PARTITIONS, "suite", *_RULE).agg(
        F.bool_and("success").alias("success"), *[F.sum(c).alias(c) for c in _COUNTS])
    so_far = (Window.partitionBy(*Q.DAY_COLUMNS, "suite", *_RULE).orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day = hours.select("suite", F.concat(F.concat_ws("-", *Q.DAY_COLUMNS), F.lit("T"), "hour", F.lit(":00:00+00:00")).alias("run_date"),
                       *_RULE, F.bool_and("success").over(so_far).alias("success"),
                       *[F.sum(c).over(so_far).alias(c) for c in _COUNTS])
    return Q.without_existence_counts(Q.with_percent(day))


# ---- reports after every landed day -------------------------------------------------

RUN_DATE = "concat(year, month, day)"
#: What is added up per group. Each report uses some; ``values_a`` and ``values_b`` are numbers of distinct values.
SUMS = {"rows": "long", "units": "long", "value": "decimal(38,6)", "other_value": "double", "price": "decimal(38,6)",
        "other_price": "double", "prices": "long", "view_rows": "long", "session_views": "long"}
DISTINCT = ("values_a", "values_b")
_GROUP = ("report", "key_1", "key_2")
_PARTIAL = ", ".join([*(f"{c} string" for c in ("run_date", *_GROUP)), *(f"{c} {t}" for c, t in SUMS.items()),
                      "counted string", "item string"])


def _sums(events: DataFrame, report: str, keys: list[Column], **sums: Column) -> DataFrame:
    keys = [*keys, F.lit(None).cast("string")][:2]
    found = events.groupBy(F.expr(RUN_DATE).alias("run_date"), keys[0].alias("key_1"), keys[1].alias("key_2")).agg(
        *[sums.get(c, F.lit(None)).cast(t).alias(c) for c, t in SUMS.items()])
    return found.select("run_date", F.lit(report).alias("report"), "key_1", "key_2", *SUMS,
                        *[F.lit(None).cast("string").alias(c) for c in ("counted", "item")])


def _values(rows: DataFrame, report: str, key: str, **counted: str) -> DataFrame:
    """Each distinct value of a group with the first day among these rows."""
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("counted"), F.col(v).alias("item")) for c, v in counted.items()]))
    found = (rows.select(F.expr(RUN_DATE).alias("run_date"), F.col(key).alias("key_1"), items.alias("i"))
             .select("run_date", "key_1", "i.*").where("item IS NOT NULL")
             .groupBy("key_1", "counted", "item").agg(F.min("run_date").alias("run_date")))
    return found.select("run_date", F.lit(report).alias("report"), "key_1", F.lit(None).cast("string").alias("key_2"),
                        *[F.lit(None).cast(t).alias(c) for c, t in SUMS.items()], "counted", "item")


def partial_reports(name: str, rows: DataFrame) -> DataFrame:
    """What the new ``rows`` of one landed table add to the five reports."""
    count = F.count(F.lit(1))
    if name == "orders_placed":
        value = {"rows": count, "value": F.sum(exact_part("price", "quantity")), "other_value": F.sum(other_part("price", "quantity"))}
        price = {"price": F.sum(exact_part("price")), "other_price": F.sum(other_part("price")), "prices": F.count("price")}
        parts = [
            _sums(rows, "order_volume_daily", [F.substring("timestamp", 1, 10), F.col("category")], **value, **price),
            _sums(rows, "product_performance", [F.col("product_id"), F.col("category")], **value, **price,
                  units=F.sum(F.col("quantity").cast("long"))),
            _sums(rows, "customer_behavior", [F.col("customer_id")], **value),
            _values(rows, "customer_behavior", "customer_id", values_a="order_id")]
    elif name == "orders_shipped":
        parts = [_sums(rows, "carrier_performance", [F.col("carrier")], rows=count),
                 _values(rows, "carrier_performance", "carrier", values_a="order_id")]
    else:
        known = rows.where("customer_id IS NOT NULL")
        parts = [_sums(rows, "device_breakdown", [F.col("device_type")], rows=count),
                 _values(rows, "device_breakdown", "device_type", values_a="session_id", values_b="customer_id"),
                 _sums(known, "customer_behavior", [F.col("customer_id")], view_rows=count, session_views=F.count("session_id")),
                 _values(known, "customer_behavior", "customer_id", values_b="session_id")]
    return reduce(DataFrame.union, parts)


def _top(rows: DataFrame, k: int, by: str, *ties: str) -> DataFrame:
    order = Window.partitionBy("run_date").orderBy(F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


REPORTS = ("run_date string, report string, order_date string, category string, order_count long, revenue double, "
           "avg_price double, product_id string, orders long, units_sold long, customer_id string, total_orders long, "
           "lifetime_value double, sessions long, page_views long, device_type string, view_count long, "
           "unique_customers long, carrier string, shipments long, unique_orders long")


def _reports(partial: DataFrame, days: list[str]) -> DataFrame:
    """The five reports as of each of ``days``."""
    first = partial.where("item IS NOT NULL").groupBy(*_GROUP, "counted", "item").agg(F.min("run_date").alias("run_date"))
    values = first.groupBy("run_date", *_GROUP).agg(*[F.count_if(F.col("counted") == c).alias(c) for c in DISTINCT])
    sums = partial.where("item IS NULL").groupBy("run_date", *_GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])
    # A day's row counts for that day and all later ones.
    later = F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("run_date"))
    groups = (sums.unionByName(values, allowMissingColumns=True).withColumn("run_date", F.explode(later))
              .groupBy("run_date", *_GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()],
                                                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DISTINCT]))
    revenue = total(F.col("value"), F.col("other_value")).alias("revenue")
    mean = F.try_divide(total(F.col("price"), F.col("other_price")), F.col("prices").cast("double")).alias("avg_price")
    of = lambda report: groups.where(F.col("report") == report)
    shown = lambda *columns: ["run_date", "report", *[F.col(a).alias(b) for a, b in columns]]
    products = of("product_performance").select(
        *shown(("key_1", "product_id"), ("key_2", "category"), ("rows", "orders"), ("units", "units_sold")), revenue, mean)
    customers = customer_totals(of("customer_behavior").where("rows > 0").select(
        "run_date", "report", F.col("key_1").alias("customer_id"), F.col("rows").alias("order_rows"),
        F.col("values_a").alias("total_orders"), F.col("value").alias("order_value"), "other_value", "view_rows",
        "session_views", F.col("values_b").alias("sessions")), "run_date", "report")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        partial.sparkSession.createDataFrame([], REPORTS),
        of("order_volume_daily").select(*shown(("key_1", "order_date"), ("key_2", "category"), ("rows", "order_count")), revenue, mean),
        _top(products, 200, "revenue", "product_id", "category"),
        _top(customers, 500, "lifetime_value", "customer_id"),
        of("device_breakdown").select(*shown(("key_1", "device_type"), ("rows", "view_count"), ("values_a", "sessions"),
                                             ("values_b", "unique_customers"))),
        of("carrier_performance").select(*shown(("key_1", "carrier"), ("rows", "shipments"), ("values_a", "unique_orders")))])


def uncovered(partial: DataFrame, covered: DataFrame) -> DataFrame:
    """(name, batch, first): saved batches that the reports don't cover yet, each with its earliest day.

    Nothing is joined, as all rows of a batch would then meet in one task; each task first reduces
    its own to one per batch and day.
    """
    days = partial.select("name", "batch", "run_date").distinct().withColumn("done", F.lit(False))
    done = covered.select("name", "batch", F.lit(None).cast("string").alias("run_date"), F.lit(True).alias("done"))
    return days.union(done).groupBy("name", "batch").agg(
        F.min("run_date").alias("first"), F.bool_or("done").alias("done")).where("NOT done").drop("done")


def update_reports(tables: dict[str, DataFrame], root: str) -> None:
    """Bring the reports of all landed days up to date with the new rows of each table.

    Only the day of the earliest new row and those after it are stated again. Which saved
    partial results the reports cover is noted after they are written, so a run that was stopped before is made up for.
    """
    for name, rows in tables.items():
        follow(rows, lambda batch: partial_reports(name, batch), root, name)
    spark = next(iter(tables.values())).sparkSession
    partial = reduce(DataFrame.union, [
        read_increments(spark, f"{root}/partial/{name}", f"{_PARTIAL}, batch long").withColumn("name", F.lit(name))
        for name in tables]).where("run_date IS NOT NULL")
    covered = read_increments(spark, f"{root}/covered", "name string, batch long")
    new = uncovered(partial, covered).collect()
    if not new:
        return
    since = min(r["first"] for r in new)
    days = [r[0] for r in partial.where(F.col("run_date") >= since).select("run_date").distinct().collect()]
    (_reports(partial, sorted(days)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{root}/reports"))
    spark.createDataFrame([(r["name"], r["batch"]) for r in new], "name string, batch long").write.mode("append").parquet(f"{root}/covered")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five reports as they stood after every landed day."""
    return read_increments(spark, f"{root}/reports", REPORTS).select([c.split()[0] for c in REPORTS.split(", ")])
