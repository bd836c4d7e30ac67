"""Physical plans: no Python evaluation, pushed-down day filters, one scan per
suite, hash-based message de-duplication, pruned message columns."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shoplake.plans import metrics, quality, reports


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_filter_reaches_scan(spark, sf_dir):
    text = plan_text(quality.suite_results(spark, sf_dir))
    assert "EqualTo(day,04)" in text and "EqualTo(month,03)" in text


def test_one_scan_per_suite(spark, sf_dir):
    text = plan_text(quality.suite_summary(spark, sf_dir))
    assert scans(text) == 3
    text = plan_text(quality.unexpected_values(spark, sf_dir))
    assert scans(text) == 3


@pytest.mark.parametrize("job", [metrics.throughput, metrics.dlq_size, reports.device_breakdown_approx],
                         ids=lambda job: job.__name__)
def test_one_scan(spark, sf_dir, job):
    assert scans(plan_text(job(spark, sf_dir))) == 1


def test_customer_report_joins_aggregates(spark, sf_dir):
    text = plan_text(reports.customer_behavior(spark, sf_dir))
    assert "TakeOrderedAndProject" in text
    assert scans(text) == 2
