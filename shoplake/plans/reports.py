"""Report jobs: read the stored lake tables under ``base_dir`` and build one report.

Each function takes a session and the folder holding the tables and returns
the report as a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import journeys, products, reports
from shoplake.session import configure
from shoplake.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, base_dir, n) for n in names]


def order_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _tables(spark, base_dir, "orders_placed")
    return reports.order_volume_daily(orders)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _tables(spark, base_dir, "orders_placed")
    return reports.product_performance(orders)


def customer_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, views = _tables(spark, base_dir, "orders_placed", "page_views")
    return reports.customer_behavior(orders, views)


def customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, views = _tables(spark, base_dir, "orders_placed", "page_views")
    return reports.customer_value(orders, views)


def device_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    (views,) = _tables(spark, base_dir, "page_views")
    return reports.device_breakdown(views)


def device_breakdown_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    (views,) = _tables(spark, base_dir, "page_views")
    return reports.device_breakdown_approx(views)


def carrier_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    (shipments,) = _tables(spark, base_dir, "orders_shipped")
    return reports.carrier_performance(shipments)


def order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _tables(spark, base_dir, "orders_placed")
    return reports.order_count(orders)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _tables(spark, base_dir, "orders_placed")
    return reports.category_summary(orders)


def device_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    (views,) = _tables(spark, base_dir, "page_views")
    return reports.device_counts(views)


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, shipments, views = _tables(spark, base_dir, "orders_placed", "orders_shipped",
                                       "page_views")
    return reports.union_by_name(orders, shipments, views)


def order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, shipments = _tables(spark, base_dir, "orders_placed", "orders_shipped")
    return journeys.order_fulfilment(orders, shipments)


def sales_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, views = _tables(spark, base_dir, "orders_placed", "page_views")
    return journeys.sales_by_device(orders, views)


def also_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _tables(spark, base_dir, "orders_placed")
    return products.also_bought(orders)


def product_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_conversion(*_tables(spark, base_dir, "page_views", "orders_placed"))


def unusual_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("orders_placed", "orders_shipped", "page_views", "dead_letters")
    return products.unusual_volume(dict(zip(names, _tables(spark, base_dir, *names))))
