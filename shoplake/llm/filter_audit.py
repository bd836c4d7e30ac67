"""What each of several document filters removes, in every order they could run in.

Which filters a document fails doesn't depend on their order, so one pass over the
texts gives each document a mask, one bit per filter. Documents of one part with equal
masks form a cell, and all orders follow from the cells' counts. The sets of active
filters are visited in Gray-code order: from one to the next a single filter is
switched, which changes the number of active failures of the cells that fail it, and a
cell's documents leave or rejoin the survivors when that number leaves or reaches zero.
The survivors of each set are kept; a step of an order is the difference of two sets.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each set of active filters, as a bit mask, the summed ``counts`` of cells that fail none of them."""
    failing = np.zeros(len(masks), np.int64)
    left = counts.sum(axis=0)
    result = np.zeros((1 << filters, counts.shape[1]), np.int64)
    result[0] = left
    active = 0
    for step in range(1, 1 << filters):
        bit = (step & -step).bit_length() - 1  # the filter that the Gray code switches next
        active ^= 1 << bit
        hit = masks >> bit & 1 == 1
        if active >> bit & 1:
            left = left - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + counts[hit & (failing == 0)].sum(axis=0)
        result[active] = left
    return result


def step_report(masks: np.ndarray, counts: np.ndarray, names: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, *lost, shapley) for all orders of the filters.

    ``counts`` has the documents of each cell first, then those of each group whose losses are reported.
    """
    n = len(names)
    left = survivors(masks, counts, n)
    fails = [int(counts[masks >> i & 1 == 1, 0].sum()) for i in range(n)]
    only = [int(counts[masks == 1 << i, 0].sum()) for i in range(n)]
    # A filter removes the same documents in all orders that run the same filters before it.
    shapley = [sum(factorial(b.bit_count()) * factorial(n - 1 - b.bit_count()) * int(left[b, 0] - left[b | 1 << i, 0])
                   for b in range(1 << n) if not b >> i & 1) for i in range(n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, *lost = (left[before] - left[after]).tolist()
            rows.append(("".join(names[j] for j in order), step, int(left[after, 0]), removed, fails[i] - removed,
                         only[i], *lost, shapley[i]))
            before = after
    return rows


def audit_filters(rows: DataFrame, failures: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``failures`` names each filter by one letter and says which rows fail it; a null
    is no failure. ``lost`` gives conditions whose removed rows are counted in columns
    of their own. All orders are listed, so this is meant for a handful of filters.
    Columns: part, filter_order, step, ``kept`` after the step, ``removed`` by it, ``redundant`` (rows that
    fail its filter but were gone already), ``unique_fails`` (rows that fail no other
    filter), the ``lost`` ones, and ``shapley`` (what the filter removes, summed over all
    orders). Nulls in ``part`` count as an empty string. An empty table gives no rows.
    """
    names = "".join(failures)
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    mask = sum((one(c) * (1 << i) for i, c in enumerate(failures.values())), F.lit(0))
    cells = rows.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                        *[one(c).alias(name) for name, c in lost.items()]).groupBy("part", "mask").agg(
        F.count("*").alias("documents"), *[F.sum(name).alias(name) for name in lost])
    counted = ["documents", *lost]
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def report(table: pa.Table) -> pa.Table:
        counts = np.stack([table[c].to_numpy() for c in counted], axis=1)
        result = step_report(table["mask"].to_numpy(), counts, names)
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(result)),
                         **{c: pa.array(v, pa.int32() if c == "step" else None) for c, v in zip(columns, zip(*result))}})

    kinds = {"filter_order": "string", "step": "int"}
    return cells.groupBy("part").applyInArrow(
        report, ", ".join(["part string", *[f"`{c}` {kinds.get(c, 'bigint')}" for c in columns]]))


def text_checks(docs: DataFrame) -> DataFrame:
    """``docs`` without their texts, with one column per fault of common filters.

    ``short`` (under 50 words), ``repetitive`` (under 65 % of the words are distinct), ``capitals`` (over 5 % of the
    characters are A to Z), ``symbols`` (any of ``#$%&*|``) and ``repeated`` (the text is
    that of a row with a smaller doc_id). A null text counts as empty. Rows without a doc_id are
    neither smaller nor larger than others.

    Texts are read once and never shuffled: the first document of each text is found by
    digest, and a row looks for itself among the first ones, so that even a text with
    very many copies is spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    counted = docs.withColumns({"__words": F.size(words), "__different": F.size(F.array_distinct(words)),
                                "__capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")), "__text": F.sha2(text, 256)})
    checked = counted.select(
        *[c for c in docs.columns if c != "text"], "__text",
        (F.col("__words") < 50).alias("short"),
        (100 * F.col("__different").cast("long") < 65 * F.col("__words").cast("long")).alias("repetitive"),
        (100 * F.col("__capitals").cast("long") > 5 * F.length(text).cast("long")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"))
    first = checked.groupBy("__text").agg(F.min("doc_id").alias("doc_id")).withColumn("__first", F.lit(True))
    return checked.join(first, ["__text", "doc_id"], "left").withColumn(
        "repeated", F.col("doc_id").isNotNull() & F.col("__first").isNull()).drop("__text", "__first")
