"""Quality suites: SQL statements of the single rules, edge values, the gate."""

from __future__ import annotations

import os

import pytest

from support import assert_same, duck
from shoplake.operators import quality as Q
from shoplake.operators import quality_sql as S
from shoplake.plans import quality as J
from shoplake.sources.tables import read_table

SQL_CASES = [
    (J.expect_not_null, S.EXPECT_NOT_NULL_SQL),
    (J.expect_in_set, S.EXPECT_IN_SET_SQL),
    (J.expect_length_between, S.EXPECT_LENGTH_BETWEEN_SQL),
    (J.expect_regex, S.EXPECT_REGEX_SQL),
    (J.expect_between, S.EXPECT_BETWEEN_SQL),
    (J.expect_column_exists, S.EXPECT_COLUMN_EXISTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    cols, rows = duck(base, sql)
    assert_same(job(spark, base), cols, rows)


def test_rule_edges(spark):
    # Made-up rows that sit on and just past every bound.
    rows = [("o1", "c", 100000.0, 1, "books", "order_placed"),
            ("o2", "c", 100000.01, 100, "Books", "order_placed"),
            ("o3", "c", 0.0, 0, " books", "order_placed"),
            ("o4", None, float("nan"), 101, None, None)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, price double, "
                                     "quantity int, category string, event_type string")
    res = {(r.expectation_type, r.column): r for r in Q.evaluate(df, Q.ORDERS_PLACED_SUITE).collect()}
    assert res[(Q.BETWEEN, "price")].unexpected_count == 3
    assert res[(Q.BETWEEN, "quantity")].unexpected_count == 2
    assert res[(Q.IN_SET, "category")].unexpected_count == 2
    assert res[(Q.IN_SET, "category")].missing_count == 1
    assert res[(Q.NOT_NULL, "customer_id")].unexpected_count == 1
    assert res[(Q.IN_SET, "event_type")].success


def test_text_rules(spark):
    urls = ["/products/prod_12", "/products/prod_１２", "/products/prod_1\r", "/products/prod_1\n",
            "/cart", "/products/prod_1?x=1", None]
    views = spark.createDataFrame([(u,) for u in urls], "page_url string")
    suite = Q.Suite("page_views", (Q.Expectation(Q.REGEX, "page_url",
                                                 {"regex": r"^/products/prod_\d+$"}),))
    r = Q.evaluate(views, suite).collect()[0]
    assert (r.missing_count, r.unexpected_count) == (1, 3)
    lengths = spark.createDataFrame([("a" * n,) for n in (4, 5, 50, 51)], "tracking_number string")
    suite = Q.Suite("orders_shipped", (Q.Expectation(Q.LENGTH_BETWEEN, "tracking_number",
                                                     {"min_value": 5, "max_value": 50}),))
    assert Q.evaluate(lengths, suite).collect()[0].unexpected_count == 2


def test_missing_column_fails_alone(spark):
    df = spark.createDataFrame([("c1", "u", "mobile", "page_view")],
                               "customer_id string, page_url string, device_type string, event_type string")
    res = {(r.expectation_type, r.column): r for r in Q.evaluate(df, Q.PAGE_VIEWS_SUITE).collect()}
    assert not res[(Q.EXISTS, "session_id")].success
    assert not res[(Q.NOT_NULL, "session_id")].success
    assert res[(Q.NOT_NULL, "session_id")].missing_count is None
    assert res[(Q.IN_SET, "device_type")].success


def test_suite_results_and_values(spark, sf_dir):
    results = J.suite_results(spark, sf_dir).collect()
    assert len(results) == 23
    assert all(r.element_count is None and r.unexpected_percent is None
               for r in results if r.expectation_type == Q.EXISTS)
    failed = {(r.suite, r.expectation_type, r.column) for r in results if not r.success
              and r.expectation_type != Q.EXISTS}
    values = J.unexpected_values(spark, sf_dir).collect()
    assert {(v.suite, v.expectation_type, v.column) for v in values} == failed
    for key in failed:
        ranks = sorted((v.rank, v["count"], v.value) for v in values
                       if (v.suite, v.expectation_type, v.column) == key)
        assert [r for r, _, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
        ordered = sorted(ranks, key=lambda t: (-t[1], t[2] is not None, t[2] or ""))
        assert ordered == ranks


def test_suite_summary_covers_every_day(spark, sf_dir):
    rows = J.suite_summary(spark, sf_dir).collect()
    for name, n in (("orders_placed", 9), ("orders_shipped", 7), ("page_views", 7)):
        days = {(r.year, r.month, r.day) for r in
                read_table(spark, sf_dir, name).select("year", "month", "day").distinct().collect()}
        mine = [r for r in rows if r.suite == name]
        assert len(mine) == len(days)
        assert all(r.evaluated == n and r.passed + r.failed == n for r in mine)


def test_gate_saves_before_failing(spark, scratch):
    df = spark.createDataFrame([("o1", "c", 0.0, 1, "books", "order_placed", "2026", "03", "04", "01")],
                               "order_id string, customer_id string, price double, quantity int, "
                               "category string, event_type string, year string, month string, "
                               "day string, hour string")
    root = os.path.join(scratch, "gate")
    with pytest.raises(J.AuditFailed) as info:
        J.run_gate(spark, df, Q.ORDERS_PLACED_SUITE, "2026-03-04", root)
    saved = J.read_summaries(spark, info.value.path).collect()
    assert len(saved) == 1 and not saved[0].success and saved[0].failed == 1
    assert saved[0].run_date == "2026-03-04T00:00:00+00:00"
    assert J.run_gate(spark, df, Q.ORDERS_PLACED_SUITE, "2026-03-05", root) is None


def test_audits_and_saved_summaries_agree(spark, sf_dir):
    summary = {(r.suite, r.run_date): tuple(r)[2:] for r in J.suite_summary(spark, sf_dir).collect()}
    for job in (J.audit_orders_placed, J.audit_orders_shipped, J.audit_page_views):
        for r in job(spark, sf_dir).collect():
            assert summary[(r.suite, r.run_date)] == tuple(r)[2:]
    saved = J.quality_result_sink(spark, sf_dir).collect()
    assert len(saved) == len(summary)
    for r in saved:
        assert r.path == f"ge-results/{r.suite}/{r.run_date[:10].replace('-', '')}T000000.json"
        assert summary[(r.suite, r.run_date)] == tuple(r)[3:]


def test_load_suite_from_json():
    text = ('{"expectation_suite_name": "s", "expectations": [{"expectation_type": '
            '"expect_column_values_to_be_between", "kwargs": {"column": "price", '
            '"min_value": 0.01, "max_value": 100000}, "meta": {}}]}')
    suite = Q.load_suite(text)
    assert suite.name == "s" and suite.expectations[0].kwargs == {"min_value": 0.01, "max_value": 100000}
