"""Catalog jobs over a lake of JSON-line hour folders: register the database
and tables, repair partitions, and the daily export of the five reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import reports
from shoplake.session import shared_dir
from shoplake.sources import lake

log = logging.getLogger(__name__)


def register(spark: SparkSession, root: str, database: str = "shop_events") -> None:
    lake.register_tables(spark, root, database,
                         db_location=f"{shared_dir(spark)}/catalog/{database}.db")


def register_and_describe(spark: SparkSession, root: str, database: str = "shop_events") -> DataFrame:
    """Register (idempotently: twice changes nothing) and return the catalog's columns."""
    register(spark, root, database)
    register(spark, root, database)
    return lake.catalog_columns(spark, database)


def repair_and_count(spark: SparkSession, database: str = "shop_events") -> DataFrame:
    """Repair every table, then count the rows each visible partition holds."""
    lake.repair_partitions(spark, database)
    parts = []
    for table in lake.TABLE_COLUMNS:
        parts.append(spark.table(f"{database}.{table}")
                     .groupBy(*lake.PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), *lake.PARTITIONS, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORTS = {
    "order_volume_daily": lambda t: reports.order_volume_daily(t["orders_placed"]),
    "product_performance": lambda t: reports.product_performance(t["orders_placed"]),
    "customer_behavior": lambda t: reports.customer_behavior(t["orders_placed"], t["page_views"]),
    "device_breakdown": lambda t: reports.device_breakdown(t["page_views"]),
    "carrier_performance": lambda t: reports.carrier_performance(t["orders_shipped"]),
}


def daily_export(spark: SparkSession, database: str, export_root: str, run_date: str) -> DataFrame:
    """Repair partitions first, then compute the five reports over all history
    and save each as ``exports/{report}/{YYYYMMDD}.csv`` under ``export_root``;
    returns one row per report with that path (relative to the root) and the
    number of rows written."""
    lake.repair_partitions(spark, database)
    tables = {t: spark.table(f"{database}.{t}") for t in ("orders_placed", "orders_shipped", "page_views")}
    rows = []
    root = export_root.rstrip("/")
    for name, build in REPORTS.items():
        path, n = lake.export_csv(build(tables), root, name, run_date)
        rows.append((name, path[len(root) + 1:], n))
    return spark.createDataFrame(rows, "report string, path string, rows long")
