"""Reports against their SQL statements and the worked customer example."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from support import assert_same, duck
from shoplake.operators import reports, reports_sql
from shoplake.plans import reports as jobs

CASES = [
    (jobs.order_volume_daily, reports_sql.ORDER_VOLUME_DAILY_SQL),
    (jobs.product_performance, reports_sql.PRODUCT_PERFORMANCE_SQL),
    (jobs.customer_behavior, reports_sql.CUSTOMER_BEHAVIOR_SQL),
    (jobs.customer_value, reports_sql.CUSTOMER_VALUE_SQL),
    (jobs.device_breakdown, reports_sql.DEVICE_BREAKDOWN_SQL),
    (jobs.carrier_performance, reports_sql.CARRIER_PERFORMANCE_SQL),
    (jobs.order_count, reports_sql.ORDER_COUNT_SQL),
    (jobs.category_summary, reports_sql.CATEGORY_SUMMARY_SQL),
    (jobs.device_counts, reports_sql.DEVICE_COUNTS_SQL),
    (jobs.union_by_name, reports_sql.UNION_BY_NAME_SQL),
    (jobs.order_fulfilment, reports_sql.ORDER_FULFILMENT_SQL),
    (jobs.sales_by_device, reports_sql.SALES_BY_DEVICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, job, sql):
    cols, rows = duck(sf_dir, sql)
    assert_same(job(spark, sf_dir), cols, rows)


@pytest.mark.parametrize("job,sql", CASES[1:4], ids=[c[0].__name__ for c in CASES[1:4]])
def test_top_k_order(spark, sf_dir, job, sql):
    cols, rows = duck(sf_dir, sql)
    assert_same(job(spark, sf_dir), cols, rows, ordered=True)


def test_sorted_reports_keep_their_order(spark, sf_dir):
    dates = [r.order_date for r in jobs.order_volume_daily(spark, sf_dir).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in dates[len(present):])
    counts = [r.shipments for r in jobs.carrier_performance(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_reports_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the scale folders")
    for job, sql in CASES:
        cols, rows = duck(odd, sql)
        assert_same(job(spark, odd), cols, rows)


def test_customer_example(spark):
    orders = spark.createDataFrame(
        [("A", "o1", 10.0, 2), ("A", "o2", 5.0, 1), ("B", "o3", 40.0, 1)],
        "customer_id string, order_id string, price double, quantity int")
    views = spark.createDataFrame(
        [("A", "s1"), ("A", "s1"), ("A", "s2"), ("C", "s9")],
        "customer_id string, session_id string")
    inflated = {r.customer_id: tuple(r)[1:] for r in reports.customer_behavior(orders, views).collect()}
    assert inflated == {"A": (2, 75.0, 2, 6), "B": (1, 40.0, 0, 0)}
    true = {r.customer_id: tuple(r)[1:] for r in reports.customer_value(orders, views).collect()}
    assert true == {"A": (2, 25.0, 2, 3), "B": (1, 40.0, 0, 0)}


def test_approx_device_breakdown_is_close(spark, sf_dir):
    exact = {r[0]: r for r in jobs.device_breakdown(spark, sf_dir).collect()}
    approx = {r[0]: r for r in jobs.device_breakdown_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a[1] == e[1]
        for i in (2, 3):
            if e[i] < 1000:
                assert a[i] == e[i]
            else:
                assert abs(a[i] - e[i]) <= 0.05 * e[i]


def test_approx_distinct_large_groups(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 2).cast("string").alias("g"),
                                        F.col("id").cast("string").alias("v"))
    out = {r.g: r.n for r in reports.approx_distinct_counts(df, "g", {"n": "v"}).collect()}
    for g in ("0", "1"):
        assert abs(out[g] - 100_000) <= 5_000
