"""Quality jobs: single-rule checks over whole tables, per-rule results and
offending values for one landed day, daily summaries, and the audit gate that
saves its summary before failing the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import quality as Q
from shoplake.session import configure, run_dir
from shoplake.sources.files import exists, move
from shoplake.sources.tables import read_table

log = logging.getLogger(__name__)

AUDIT_DAY = "2026-03-04"
SUMMARY_SCHEMA = ("suite string, run_date string, success boolean, evaluated long, "
                  "passed long, failed long")


class AuditFailed(RuntimeError):
    """Raised by the gate after the failing summary has been saved."""

    def __init__(self, suite: str, run_date: str, path: str):
        super().__init__(f"quality suite {suite} failed for {run_date}; summary saved at {path}")
        self.suite, self.run_date, self.path = suite, run_date, path


def _whole_tables(spark: SparkSession, base_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    """Results of the rules of the given kinds, each suite over its whole table."""
    configure(spark)
    out = None
    for suite in Q.SUITES.values():
        chosen = tuple(e for e in suite.expectations if e.expectation_type in kinds)
        if not chosen:
            continue
        res = Q.evaluate(read_table(spark, base_dir, suite.name), Q.Suite(suite.name, chosen))
        out = res if out is None else out.unionByName(res)
    return out


def _rule_rows(df: DataFrame) -> DataFrame:
    return df.select("suite", "column", "element_count", "missing_count", "unexpected_count",
                     "success")


def expect_column_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(_whole_tables(spark, base_dir, (Q.EXISTS,)))


def expect_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(_whole_tables(spark, base_dir, (Q.NOT_NULL,)))


def expect_between(spark: SparkSession, base_dir: str) -> DataFrame:
    bounds = {e.column: e.kwargs for e in Q.ORDERS_PLACED_SUITE.expectations
              if e.expectation_type == Q.BETWEEN}
    lo = F.col("column")
    min_value = max_value = None
    for col, kw in bounds.items():
        min_value = (F.when(lo == col, F.lit(float(kw["min_value"]))) if min_value is None
                     else min_value.when(lo == col, F.lit(float(kw["min_value"]))))
        max_value = (F.when(lo == col, F.lit(float(kw["max_value"]))) if max_value is None
                     else max_value.when(lo == col, F.lit(float(kw["max_value"]))))
    res = _whole_tables(spark, base_dir, (Q.BETWEEN,))
    return res.select("suite", "column", min_value.alias("min_value"), max_value.alias("max_value"),
                      "element_count", "missing_count", "unexpected_count", "success")


def expect_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(_whole_tables(spark, base_dir, (Q.IN_SET,)))


def expect_length_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(_whole_tables(spark, base_dir, (Q.LENGTH_BETWEEN,)))


def expect_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(_whole_tables(spark, base_dir, (Q.REGEX,)))


def _day_tables(spark: SparkSession, base_dir: str, day: str):
    configure(spark)
    for suite in Q.SUITES.values():
        yield suite, read_table(spark, base_dir, suite.name).filter(Q.day_filter(day))


def suite_results(spark: SparkSession, base_dir: str, day: str = AUDIT_DAY) -> DataFrame:
    """All rules of the three suites on one landed day; a suite whose table has
    no rows that day gives no rows."""
    out = None
    for suite, df in _day_tables(spark, base_dir, day):
        res = Q.evaluate(df, suite, Q.DAY_COLUMNS).drop(*Q.DAY_COLUMNS)
        out = res if out is None else out.unionByName(res)
    return Q.without_existence_counts(out)


def unexpected_values(spark: SparkSession, base_dir: str, day: str = AUDIT_DAY) -> DataFrame:
    out = None
    for suite, df in _day_tables(spark, base_dir, day):
        res = Q.unexpected_values(df, suite)
        if res is not None:
            out = res if out is None else out.unionByName(res)
    return out.select("suite", "expectation_type", "column", "value", "count",
                      F.col("rank").cast("int"))


def suite_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of each suite for every landed day, all days in one pass per table."""
    configure(spark)
    out = None
    for suite in Q.SUITES.values():
        res = Q.daily_summaries(read_table(spark, base_dir, suite.name), suite)
        out = res if out is None else out.unionByName(res)
    return out


# ---- the gate ---------------------------------------------------------------------

def summary_path(results_root: str, suite: str, day: str) -> str:
    return f"{results_root}/{suite}/{day.replace('-', '')}T000000.json"


def save_summary(summary: DataFrame, path: str) -> None:
    """Write one audit summary as a JSON record, replacing an earlier one."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def run_gate(spark: SparkSession, table: DataFrame, suite: Q.Suite, day: str,
             results_root: str) -> DataFrame | None:
    """Audit one landed day: skip when it has no rows, save the summary, then
    raise ``AuditFailed`` when any rule failed. Returns the saved summary.

    Only the day's partitions are read. The summary is computed once, written,
    and the pass or fail decision is read from the written record, so the
    saved file and the outcome cannot disagree.
    """
    day_rows = table.filter(Q.day_filter(day))
    if day_rows.isEmpty():
        log.info("no %s rows landed on %s; audit skipped", suite.name, day)
        return None
    summary = Q.summarize(Q.evaluate(day_rows, suite), F.lit(f"{day}T00:00:00+00:00"))
    path = summary_path(results_root, suite.name, day)
    save_summary(summary, path)
    saved = read_summaries(spark, path)
    row = saved.first()
    log.info("audit %s %s: %d of %d rules passed", suite.name, day, row.passed, row.evaluated)
    if not row.success:
        raise AuditFailed(suite.name, day, path)
    return saved


def _audit(spark: SparkSession, base_dir: str, name: str, day: str = AUDIT_DAY) -> DataFrame:
    configure(spark)
    root = run_dir(spark, "audit")
    table = read_table(spark, base_dir, name)
    try:
        saved = run_gate(spark, table, Q.SUITES[name], day, root)
    except AuditFailed as failure:
        log.warning(str(failure))
        saved = read_summaries(spark, failure.path)
    if saved is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return saved


def audit_orders_placed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, "orders_placed")


def audit_orders_shipped(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, "orders_shipped")


def audit_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, "page_views")


def save_summaries(summaries: DataFrame, results_root: str) -> None:
    """Save many audit summaries, each as ``save_summary`` would.

    One write files them all in a folder of this run, from where each record is
    moved to its place. Only a record that replaces an earlier one is written on its own.
    """
    spark = summaries.sparkSession
    staged = run_dir(spark, "summaries")
    # The folders' columns repeat two that the records keep.
    (summaries.select("*", F.col("suite").alias("of"), F.substring("run_date", 1, 10).alias("day"))
     .repartition("of", "day").write.partitionBy("of", "day").json(staged))
    filed = spark.read.schema(f"{SUMMARY_SCHEMA}, of string, day string").json(staged)
    for row in filed.select("of", "day", "success").collect():
        if not row.success:
            log.warning("quality suite %s failed for %s", row.of, row.day)
        folder, path = f"{staged}/of={row.of}/day={row.day}", summary_path(results_root, row.of, row.day)
        if exists(spark, path):
            save_summary(read_summaries(spark, folder), path)
        else:
            move(spark, folder, path)


def quality_result_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit every landed day of every table, save each summary under its suite
    and run time, and read the saved records back with their paths.

    The summaries of all days come from one aggregation per table. Only they,
    one row per suite and day, reach the driver, to name the files.
    """
    configure(spark)
    base = run_dir(spark, "quality-results")
    save_summaries(suite_summary(spark, base_dir), f"{base}/ge-results")
    if not exists(spark, f"{base}/ge-results"):
        return spark.createDataFrame([], f"path string, {SUMMARY_SCHEMA}")
    saved = read_summaries(spark, f"{base}/ge-results/*/*.json")
    rel = F.regexp_extract(F.input_file_name(), r"(ge-results/[^/]+/[^/]+\.json)/[^/]+$", 1)
    return saved.select(rel.alias("path"), "suite", "run_date", "success", "evaluated",
                        "passed", "failed")


def audit_lake_day(spark: SparkSession, lake_root: str, table: str, day: str,
                   results_root: str) -> DataFrame | None:
    """The audit gate on one landed day of a lake table.

    Only that day's hour folders are listed and read, with the columns the
    data really has (so a column missing from every line fails its rules
    instead of reading as nulls). A day without files is skipped with no
    summary. Raises ``AuditFailed`` after saving a failing summary.
    """
    from shoplake.sources import lake

    configure(spark)
    day_rows = lake.read_day(spark, lake_root, table, day)
    if day_rows is None:
        return None
    return run_gate(spark, day_rows, Q.SUITES[table], day, results_root)
