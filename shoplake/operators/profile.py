"""What the columns of tables hold, to know the data before writing audit rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _values(name: str, table: DataFrame, skip: tuple[str, ...]) -> DataFrame:
    """One row per row and column of the table: its text or its number, the other one null."""
    cells = []
    for field in table.schema.fields:
        if field.name in skip:
            continue
        value, is_number = F.col(f"`{field.name}`"), isinstance(field.dataType, NumericType)
        cells.append(F.struct(
            F.lit(field.name).alias("column"),
            (F.lit(None) if is_number else value).cast("string").alias("text"),
            (value if is_number else F.lit(None)).cast("double").alias("number")))
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))


def profile(tables: dict[str, DataFrame], skip: tuple[str, ...] = ()) -> DataFrame:
    """Rows, nulls, distinct values and extremes of every column but those in ``skip``.

    Columns that hold no numbers are compared as text and also get their lengths in
    characters and their most frequent value (ties: the first in code point order).
    Numbers are compared as doubles; their extremes leave NaN aside. Equal values are
    counted before they are exchanged, so a value that most rows hold costs no more than
    a rare one. Columns of an empty table have 0 rows.
    """
    cells = reduce(DataFrame.union, [_values(name, table, skip) for name, table in tables.items()])
    counts = cells.groupBy("table_name", "column", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    names = [(name, column) for name, table in tables.items() for column in table.columns if column not in skip]
    empty = counts.sparkSession.createDataFrame(names, "table_name string, column string").select(
        "*", F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(0).cast("long"))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    length, number = F.char_length("text"), F.when(~F.isnan("number"), F.col("number"))
    # The least of (-count, text) is the most frequent text, the first one among equals.
    top = F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("less"), "text")))
    return (counts.union(empty).groupBy("table_name", "column")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
                 F.count_if(known).alias("distinct_values"), F.min(length).alias("min_length"),
                 F.max(length).alias("max_length"), top.alias("_top"),
                 F.min(number).alias("min_number"), F.max(number).alias("max_number"))
            .select("table_name", "column", "rows", "nulls", "distinct_values", "min_length", "max_length",
                    F.col("_top.text").alias("top_value"), (-F.col("_top.less")).alias("top_rows"),
                    "min_number", "max_number"))
