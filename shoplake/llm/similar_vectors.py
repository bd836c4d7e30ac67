"""Near-duplicate vectors, by spherical-cap filters.

A filter is a direction, and a vector passes those filters whose inner product
with it exceeds a limit. Similar vectors pass the same filters far more often than
others, so only vectors that share a filter are compared:

1. Equal vectors become one.
2. A filter's direction is a pair of short codes, one for each half of a randomly
   turned vector. The filters that a vector passes are read off the two lists of code
   products; the many others are never tried.
3. Filters that a single vector passes are dropped before any vector moves.
   Vectors then meet at the filters that they share, large gatherings in blocks.
4. There cosines are computed exactly. A pair that shares several filters counts
   at the first of them, and only sums per vector leave a task, never pairs.

Limit and number of filters follow from the number of vectors, so that chance
meetings stay rare at any size. A pair right at the least cosine is missed with a
probability below one in a hundred, a closer one more rarely; none below it is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.storage import saved
from shoplake.llm.top_products import matrix

#: Random turns of the space; filters are spread over them, since those of one turn overlap.
TURNS = 32
#: Filters that a pair at the least cosine shares on average.
SHARED = 14
#: Vectors of a group that pass a filter by chance, on average.
BY_CHANCE = 0.25
#: Vectors that meet in one task come from one or two blocks of this size.
BLOCK_ROWS = 2048
#: Rows whose products with all others are held at a time.
STRIPE = 256


@lru_cache(4)
def _tail(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One coordinate of a random unit vector: values from 0 to 1, their density, the chance to exceed them."""
    values = np.linspace(0, 1, 200_001)
    density = (1 - values ** 2) ** ((size - 3) / 2)
    beyond = density[::-1].cumsum()[::-1]
    return values, density, beyond / (2 * beyond[0])


def plan_filters(size: int, rows: int, at_least: float) -> tuple[float, int]:
    """The limit of a filter and the number of codes per half, for ``rows`` vectors of ``size`` numbers."""
    values, density, beyond = _tail(size)
    chance = min(0.02, BY_CHANCE / rows)
    limit = float(np.interp(-chance, -beyond, values))
    # Of two vectors at the least cosine one passes a filter: how often does the other?
    passed = values >= limit
    own = values[passed]
    needed = (limit - at_least * own) / np.sqrt(np.maximum(1e-12, (1 - at_least ** 2) * (1 - own ** 2)))
    others, _, rest = _tail(size - 1)
    both = np.where(needed >= 0, np.interp(needed, others, rest), 1 - np.interp(-needed, others, rest))
    shared = float((both * density[passed]).sum() / density[passed].sum())
    filters = SHARED / shared / chance
    return limit, int(np.ceil(np.sqrt(filters / TURNS)))


@lru_cache(2)
def _directions(size: int, codes: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The random turns, and the codes of both halves; the same in every task."""
    random = np.random.RandomState(23)
    turns = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(TURNS)]
    halves = [random.normal(size=(codes, n)) for n in (size // 2, size - size // 2)]
    return turns, [h / np.linalg.norm(h, axis=1, keepdims=True) / np.sqrt(2) for h in halves]


def passed_filters(units: np.ndarray, limit: float, codes: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter that a unit vector passes."""
    size = units.shape[1]
    turns, (first, second) = _directions(size, codes)
    rows, filters = [], []
    step = max(1, (1 << 20) // codes)
    for low in range(0, len(units), step):
        for number, turn in enumerate(turns):
            turned = units[low:low + step] @ turn
            left, right = turned[:, :size // 2] @ first.T, turned[:, size // 2:] @ second.T
            row, i = np.nonzero(left >= limit - right.max(axis=1, keepdims=True))
            for a in range(0, len(row), step):
                r, c = row[a:a + step], i[a:a + step]
                at, j = np.nonzero(right[r] >= limit - left[r, c][:, None])
                rows.append(low + r[at])
                filters.append((number * codes + c[at]) * codes + j)
    return np.concatenate(rows), np.concatenate(filters)


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one."""
    rows = matrix(column, size)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that cut no group of equal ``keys``, with the bounds of the groups."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        new = np.zeros(max(0, len(table) - 1), bool)
        for key in keys:
            new |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(new) + 1))
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1])
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows that the links ``a``-``b`` connect the same, smallest label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _links(units: np.ndarray, copies: np.ndarray, rows: np.ndarray, others: np.ndarray, at_least: float,
           earlier) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector that no earlier filter counts, and a label for those connected here.

    Each of ``rows`` is compared with each of ``others``, or with the later ones where both are the same.
    """
    count, label, before = np.zeros(len(units), np.int64), np.arange(len(units)), None
    for low in range(0, len(rows), STRIPE):
        some = rows[low:low + STRIPE]
        linked = units[some] @ units[others].T >= at_least
        if rows is others:
            linked &= some[:, None] < others
        if not linked.any():
            continue
        a, b = np.nonzero(linked)
        _merge(label, some[a], others[b])
        before = earlier() if before is None else before
        linked &= before[some] @ before[others].T == 0
        count[some] += linked @ copies[others]
        count[others] += copies[some] @ linked
    return count, label


def link_vectors(vectors: DataFrame, at_least: float = 0.93, row_id: str = "vec_id", vector: str = "embedding",
                 group: str = "label") -> DataFrame:
    """(``row_id``, n_links, component_id, kept) for each row: its links and the class they put it in.

    Two vectors of one ``group`` link from a cosine of ``at_least`` on, which must be above 0.
    ``n_links`` counts the other rows that a row links with, ``component_id`` is the
    smallest id that can be reached by links, and ``kept`` marks the rows of that id.
    Without links a row stays alone. So do rows without id or group and
    vectors that are null, empty, all zeros or have a null or non-finite component.
    Shorter vectors count as filled up with zeros. Repeated rows count as rows of their own.

    The time for a group of m different vectors that are all similar grows with the
    square of m, as each row is told its number of links; equal vectors cost nothing extra.
    """
    usable = (F.col(row_id).isNotNull() & F.col(group).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    text = F.concat_ws("|", F.col(group).cast("string"), F.col(vector).cast("string"))
    rows = vectors.select(F.col(row_id).alias("id"), F.col(group).alias("g"), F.col(vector).alias("v"),
                          F.when(usable, F.unhex(F.sha2(text, 256))).alias("key"))
    found = rows.where("key IS NOT NULL")
    # Grouping by the vector as well keeps this a hash aggregation; the key alone would do.
    kinds = saved(found.groupBy("key", "g", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")
    largest = kinds.groupBy("g").agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"))
    most, size = largest.agg(F.max("n"), F.max("size")).first()
    if not most:
        return rows.select(F.col("id").alias(row_id), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = max(size, 16)
    limit, codes = plan_filters(size, most, at_least)

    def pass_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, passed = passed_filters(unit_rows(batch.column(1), size), limit, codes)
            order = np.lexsort((passed, row))
            ends = np.searchsorted(row[order], np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(passed[order], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], ["node", "g", "filters"])

    kind = kinds.schema["g"].dataType.simpleString()
    passes = saved(kinds.select("node", "v", "g").mapInArrow(pass_filters, f"node bigint, g {kind}, filters array<bigint>"),
                   "filters").select("node", "g", F.explode("filters").alias("filter"))
    meetings = passes.groupBy("g", "filter").agg(F.count("*").alias("n")).where("n > 1")
    invited = passes.join(meetings, ["g", "filter"]).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("filter", "n"))).alias("at"))
    blocks = F.ceil(F.col("to.n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("node"), blocks)
    visits = (kinds.join(invited, "node").select("g", "node", "copies", "v", F.col("at.filter").alias("filters"),
                                                 F.explode("at").alias("to"))
              .select("*", F.col("to.filter").alias("filter"), own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
              .select("g", "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "own", "node", "copies", "v", "filters"))
    meeting = ["g", "filter", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, meeting):
            table = table.combine_chunks()
            units = unit_rows(table["v"], size)
            own, low, high, here, node, copies = (
                table[c].to_numpy() for c in ("own", "low", "high", "filter", "node", "copies"))
            lengths = table["filters"].combine_chunks().value_lengths().to_numpy()
            ends = np.concatenate(([0], np.cumsum(lengths)))
            filters = table["filters"].combine_chunks().flatten().to_numpy()
            results = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                def earlier() -> np.ndarray:
                    """Which filters before this one each vector passes, leaving out those of a single vector."""
                    passed, row = filters[ends[a]:ends[b]], np.repeat(np.arange(b - a), lengths[a:b])
                    names, at, n = np.unique(passed, return_inverse=True, return_counts=True)
                    column = np.cumsum((names < here[a]) & (n > 1)) - 1
                    counts = (passed < here[a]) & (n[at] > 1)
                    result = np.zeros((b - a, column[-1] + 1), np.float32)
                    result[row[counts], column[at[counts]]] = 1
                    return result

                rows = others = np.arange(b - a)
                if low[a] != high[a]:
                    rows, others = np.flatnonzero(own[a:b] == low[a]), np.flatnonzero(own[a:b] == high[a])
                count, label = _links(units[a:b], copies[a:b], rows, others, at_least, earlier)
                apart = np.flatnonzero((count > 0) | (label != np.arange(b - a)))
                if len(apart):
                    results.append((node[a:b][apart], count[apart], node[a:b][label[apart]]))
            if results:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*results)],
                                                 ["node", "links", "with"])

    links = saved(visits.repartition(*meeting).sortWithinPartitions(*meeting)
                  .mapInArrow(compare, "node bigint, links bigint, with bigint"), "links")
    classes = components(links.where("node != with").select(F.col("node").alias("a"), F.col("with").alias("b")))
    members = kinds.select("node", "id").join(classes, "node")
    smallest = members.groupBy("component").agg(F.min("id").alias("smallest"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links")).join(
        members.join(smallest, "component").select("node", "smallest"), "node", "full")
    known = kinds.select("key", "node", "id", "copies").join(linked, "node", "left").where(
        "copies > 1 OR smallest IS NOT NULL")
    component = F.coalesce("smallest", "known.id", "rows.id")
    return rows.select("id", "key").alias("rows").join(known.alias("known"), "key", "left").select(
        F.col("rows.id").alias(row_id),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.col("rows.id").eqNullSafe(component).alias("kept"))
