"""Declarative data-quality suites evaluated as Spark aggregations.

A suite is a named list of expectations, each ``(expectation_type, kwargs)``,
in the JSON form quality tools store them (``load_suite`` reads that form).
All rules of a suite are evaluated in one aggregation over one scan: every
rule contributes a few ``count_if`` columns, so a suite costs one pass over
the data however many rules it holds, and grouping by day audits every day of
history in that same pass instead of a driver-side loop over days.

Semantics: bounds are inclusive; set, range, length and pattern rules skip
nulls (nulls are "missing", never "unexpected"); a rule fails when one value
breaks it; a rule on a column the data does not have fails without stopping
the other rules.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.payload import kept

EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
LENGTH_BETWEEN = "expect_column_value_lengths_to_be_between"
REGEX = "expect_column_values_to_match_regex"


@dataclass(frozen=True)
class Expectation:
    expectation_type: str
    column: str
    kwargs: dict = field(default_factory=dict, hash=False, compare=False)


@dataclass(frozen=True)
class Suite:
    name: str
    expectations: tuple[Expectation, ...]


def _e(kind: str, column: str, **kwargs) -> Expectation:
    return Expectation(kind, column, kwargs)


# The three suites of the shop lake.
ORDERS_PLACED_SUITE = Suite("orders_placed", (
    _e(EXISTS, "order_id"),
    _e(EXISTS, "customer_id"),
    _e(NOT_NULL, "order_id"),
    _e(NOT_NULL, "customer_id"),
    _e(NOT_NULL, "price"),
    _e(BETWEEN, "price", min_value=0.01, max_value=100000),
    _e(BETWEEN, "quantity", min_value=1, max_value=100),
    _e(IN_SET, "category", value_set=["electronics", "clothing", "home", "sports", "books", "beauty"]),
    _e(IN_SET, "event_type", value_set=["order_placed"]),
))

ORDERS_SHIPPED_SUITE = Suite("orders_shipped", (
    _e(EXISTS, "order_id"),
    _e(NOT_NULL, "order_id"),
    _e(NOT_NULL, "tracking_number"),
    _e(NOT_NULL, "estimated_delivery"),
    _e(IN_SET, "carrier", value_set=["UPS", "FedEx", "USPS", "DHL"]),
    _e(IN_SET, "event_type", value_set=["order_shipped"]),
    _e(LENGTH_BETWEEN, "tracking_number", min_value=5, max_value=50),
))

PAGE_VIEWS_SUITE = Suite("page_views", (
    _e(EXISTS, "session_id"),
    _e(NOT_NULL, "session_id"),
    _e(NOT_NULL, "customer_id"),
    _e(NOT_NULL, "page_url"),
    _e(IN_SET, "device_type", value_set=["desktop", "mobile", "tablet"]),
    _e(IN_SET, "event_type", value_set=["page_view"]),
    _e(REGEX, "page_url", regex=r"^/products/prod_\d+$"),
))

SUITES = {s.name: s for s in (ORDERS_PLACED_SUITE, ORDERS_SHIPPED_SUITE, PAGE_VIEWS_SUITE)}

DAY_COLUMNS = ("year", "month", "day")


def load_suite(path_or_text: str) -> Suite:
    """Read a suite stored as ``{expectation_suite_name, expectations: [...]}``."""
    text = path_or_text
    if not path_or_text.lstrip().startswith("{"):
        with open(path_or_text, encoding="utf-8") as fh:
            text = fh.read()
    doc = json.loads(text)
    exps = []
    for item in doc["expectations"]:
        kwargs = dict(item.get("kwargs", {}))
        column = kwargs.pop("column")
        exps.append(Expectation(item["expectation_type"], column, kwargs))
    return Suite(doc["expectation_suite_name"], tuple(exps))


def java_regex(pattern: str) -> str:
    """A pattern whose ``\\d`` matches any Unicode decimal digit and whose ``$``
    matches only at the end or before one final line feed, as in Python."""
    return "(?Ud)" + pattern


def _breaks(exp: Expectation, c: Column) -> Column:
    """True for a non-null value that breaks a value-level rule."""
    kw = exp.kwargs
    if exp.expectation_type == BETWEEN:
        x = c.try_cast("double")
        inside = F.lit(True)
        if kw.get("min_value") is not None:
            inside = inside & (x >= F.lit(float(kw["min_value"])))
        if kw.get("max_value") is not None:
            inside = inside & (x <= F.lit(float(kw["max_value"])))
        return ~F.coalesce(inside & ~F.isnan(x), F.lit(False))
    if exp.expectation_type == IN_SET:
        return ~c.cast("string").isin(*kw["value_set"])
    if exp.expectation_type == LENGTH_BETWEEN:
        n = F.length(c.cast("string"))
        return ~n.between(int(kw["min_value"]), int(kw["max_value"]))
    if exp.expectation_type == REGEX:
        return ~c.cast("string").rlike(java_regex(kw["regex"]))
    raise ValueError(f"unsupported expectation {exp.expectation_type}")


def _rule_struct(exp: Expectation, columns: set[str]) -> Column:
    """Aggregate expressions giving one struct of counts for the rule."""
    present = exp.column in columns
    n = F.count(F.lit(1))
    null_long = F.lit(None).cast("long")
    if exp.expectation_type == EXISTS:
        missing = F.lit(0).cast("long") if present else null_long
        unexpected = missing
        success = F.lit(present)
    elif not present:
        missing, unexpected, success = null_long, null_long, F.lit(False)
    else:
        c = F.col(exp.column)
        missing = F.count_if(c.isNull())
        if exp.expectation_type == NOT_NULL:
            unexpected = missing
        else:
            unexpected = F.count_if(c.isNotNull() & _breaks(exp, c))
        success = unexpected == 0
    return F.struct(F.lit(exp.expectation_type).alias("expectation_type"),
                    F.lit(exp.column).alias("column"),
                    success.alias("success"), n.alias("element_count"),
                    missing.cast("long").alias("missing_count"),
                    unexpected.cast("long").alias("unexpected_count"))


def evaluate(df: DataFrame, suite: Suite, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Per-rule results of ``suite`` over ``df`` (per group when ``group_by`` is set).

    Returns ``*group_by, suite, expectation_type, column, success,
    element_count, missing_count, unexpected_count, unexpected_percent``.
    A global evaluation always gives one row per rule, even for no data.
    """
    columns = set(df.columns)
    rules = [_rule_struct(e, columns) for e in suite.expectations]
    agg = (df.groupBy(*group_by) if group_by else df.groupBy()).agg(F.array(*rules).alias("_r"))
    out = agg.select(*group_by, F.lit(suite.name).alias("suite"), F.inline("_r"))
    return with_percent(out)


def with_percent(results: DataFrame) -> DataFrame:
    """Add the share of offending values among those that a rule looks at."""
    base = (F.when(F.col("expectation_type") == NOT_NULL, F.col("element_count"))
            .otherwise(F.col("element_count") - F.col("missing_count")))
    pct = F.when(F.col("expectation_type") != EXISTS,
                 F.try_divide(F.col("unexpected_count").cast("double") * 100.0, base.cast("double")))
    return results.withColumn("unexpected_percent", pct)


def without_existence_counts(results: DataFrame) -> DataFrame:
    """An existence rule looks at the columns, not the values, so it reports no counts."""
    return results.withColumns({c: F.when(F.col("expectation_type") != EXISTS, F.col(c))
                                for c in ("element_count", "missing_count", "unexpected_count")})


def value_text(c: Column) -> Column:
    """A value as text: strings unchanged, integers plain, doubles in shortest form."""
    return c.cast("string")


def unexpected_values(df: DataFrame, suite: Suite, group_by: tuple[str, ...] = (),
                      limit: int = 20) -> DataFrame | None:
    """The most frequent offending values of each failing value-level rule.

    Per rule at most ``limit`` values, highest count first, ties by value
    text; not-null rules list the null value. One scan serves all rules:
    each row emits a (rule, value) pair for every rule it breaks. The pairs
    are counted by a hash aggregation, and the per-rule ranking is a window
    with a row-number limit, which Spark pre-filters to ``limit`` rows per
    rule inside each task before shuffling, so a rule with millions of
    distinct bad values moves only ``limit`` rows per task.
    """
    columns = set(df.columns)
    pairs = []
    for exp in suite.expectations:
        if exp.expectation_type == EXISTS or exp.column not in columns:
            continue
        c = F.col(exp.column)
        bad = c.isNull() if exp.expectation_type == NOT_NULL else (c.isNotNull() & _breaks(exp, c))
        pairs.append((bad, F.struct(F.lit(exp.expectation_type).alias("expectation_type"),
                                    F.lit(exp.column).alias("column"),
                                    value_text(c).alias("value"))))
    if not pairs:
        return None
    rows = df.select(*group_by, F.inline(kept(pairs)))
    rule = [*group_by, "suite", "expectation_type", "column"]
    counted = (rows.groupBy(*group_by, "expectation_type", "column", "value")
               .agg(F.count(F.lit(1)).alias("count"))
               .withColumn("suite", F.lit(suite.name)))
    order = Window.partitionBy(*rule).orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return (counted.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= limit)
            .select(*rule, "value", "count", "rank"))


def summarize(results: DataFrame, run_date: Column, group_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per suite (and group): success, evaluated, passed, failed."""
    return (results.groupBy(*group_by, "suite")
            .agg(F.bool_and("success").alias("success"), F.count(F.lit(1)).alias("evaluated"),
                 F.count_if(F.col("success")).alias("passed"),
                 F.count_if(~F.col("success")).alias("failed"))
            .withColumn("run_date", run_date)
            .select(*group_by, "suite", "run_date", "success", "evaluated", "passed", "failed"))


def day_run_date() -> Column:
    """The run time of a day's audit, midnight UTC, as ISO text with offset."""
    return F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"),
                    F.lit("T00:00:00+00:00"))


def daily_summaries(df: DataFrame, suite: Suite) -> DataFrame:
    """Audit summary of ``suite`` for every day present in ``df``'s partitions."""
    results = evaluate(df, suite, DAY_COLUMNS)
    return summarize(results, day_run_date(), DAY_COLUMNS).select(
        "suite", "run_date", "success", "evaluated", "passed", "failed")


def day_filter(day: str) -> Column:
    """Partition filter for one ``yyyy-MM-dd`` day; it prunes hour folders."""
    y, m, d = day.split("-")
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)
