"""Audits and reports built from increments equal those over all rows, whatever the runs and their order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import rows_of

from shoplake.operators import quality as Q
from shoplake.operators import reports as R
from shoplake.plans import quality, streams
from shoplake.sources.tables import read_table
from shoplake.streaming import increments

NAMES = ("orders_placed", "orders_shipped", "page_views")


@pytest.fixture(scope="module")
def runs(spark, sf_dir, tmp_path_factory):
    """Three runs over the tables, the last with rows late for all days, then one without new rows."""
    base = str(tmp_path_factory.mktemp("increments"))
    counts = []
    for run in range(4):
        for name in NAMES if run < 3 else ():
            late = F.pmod(F.xxhash64(*PARTS, "event_type", "timestamp"), F.lit(5)) == 0
            part = (~late & (F.col("day") <= "04"), ~late & (F.col("day") > "04"), late)[run]
            read_table(spark, sf_dir, name).where(part).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
        landed = streams._landed(spark, base)
        increments.update_audits(landed, f"{base}/audits")
        increments.update_reports(landed, f"{base}/reports")
        counts.append({p: os.stat(p).st_mtime_ns for d, _, fs in os.walk(f"{base}/reports/reports") for f in fs
                       for p in [os.path.join(d, f)]})
    return base, counts


PARTS = ("year", "month", "day", "hour")


def test_hourly_audits(spark, sf_dir, runs):
    got = increments.hourly_results(spark, f"{runs[0]}/audits")
    day = got.where("run_date LIKE '2026-03-04%'")
    last = day.groupBy("suite").agg(F.max("run_date").alias("run_date"))
    assert sorted(map(repr, rows_of(day.join(last, ["suite", "run_date"]).drop("run_date")))) == sorted(
        map(repr, rows_of(quality.suite_results(spark, sf_dir, "2026-03-04"))))
    for name in NAMES:
        rows = read_table(spark, sf_dir, name).where(Q.day_filter("2026-03-06") & (F.col("hour") <= "13"))
        want = Q.without_existence_counts(Q.evaluate(rows, Q.SUITES[name]))
        at = got.where((F.col("suite") == name) & (F.col("run_date") == "2026-03-06T13:00:00+00:00")).drop("run_date")
        assert sorted(map(repr, rows_of(at))) == sorted(map(repr, rows_of(want)))


@pytest.mark.parametrize("day", ["03", "08"])
def test_reports_after_a_day(spark, sf_dir, runs, day):
    orders, shipments, views = (read_table(spark, sf_dir, n).where(F.col("day") <= day) for n in NAMES)
    got = increments.read_reports(spark, f"{runs[0]}/reports").where(F.col("run_date") == f"202603{day}")
    for report, want in {
            "order_volume_daily": R.order_volume_daily(orders), "product_performance": R.product_performance(orders),
            "customer_behavior": R.customer_behavior(orders, views), "device_breakdown": R.device_breakdown(views),
            "carrier_performance": R.carrier_performance(shipments)}.items():
        rows = got.where(F.col("report") == report).select(want.columns)
        assert sorted(map(repr, rows_of(rows))) == sorted(map(repr, rows_of(want))), report


def test_a_run_without_new_rows_writes_nothing(runs):
    assert runs[1][3] == runs[1][2]


def test_only_later_days_are_stated_again(runs):
    """The second run brought rows from the fifth on; the reports of the days before kept their files."""
    first = {p for p in runs[1][0] if "run_date=2026030" in p}
    assert first and all(runs[1][1].get(p) == runs[1][0][p] for p in first)


def test_uncovered_batches_are_found_without_a_join(spark):
    """A join would bring all rows of a batch into one task."""
    partial = spark.createDataFrame([("a", 0, "20260302"), ("a", 1, "20260304"), ("a", 1, "20260303"), ("b", 0, "20260305")],
                                    "name string, batch long, run_date string")
    found = increments.uncovered(partial, spark.createDataFrame([("a", 0), ("c", 0)], "name string, batch long"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, "20260303"), ("b", 0, "20260305")]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
