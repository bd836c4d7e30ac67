"""The exact best inner products of query vectors, with an index of distances to pivots.

One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance. Every vector is keyed by its nearest pivot and
its distance to it, and stored in blocks of neighbouring keys: thin rings around
a pivot. By the triangle inequality a ring whose distances differ from the
query's by more than its worst result so far holds nothing better. Rings are
visited from the nearest outward, and those are skipped.

Queries form groups and rings form bands. One task compares one group with one
band, so a vector is sent once per group and a query once per band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import saved

#: Bounded samples: pivots, and vectors that give each query a first bound.
PIVOTS, FIRST_LOOK = 64, 2048
RING_ROWS, QUERY_ROWS = 4096, 1024
#: Vectors and queries that one task compares.
BAND_ROWS, GROUP_ROWS = 16 * RING_ROWS, 8 * QUERY_ROWS
#: Fewer vectors than would fill so many bands are still shared among tasks.
LEAST_BANDS = 12
#: Beyond so many tasks, each compares several groups with their bands, one after another.
MOST_TASKS = 10_000
#: Distances are floating-point; bounds are widened by this share.
SLACK = 1e-6

#: The score of no result; low enough, and safe to negate.
_NONE = -(1 << 62)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of equal length, filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(column), size))
    result[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return result


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, ties to the smaller id."""
    n = scores.shape[1]
    if ids.ndim == 1 and n > 4 * k:
        # One number per column that ranks by score and then by id, to sort only what is kept.
        order = np.argsort(ids, kind="stable")
        scores, ids = scores[:, order], ids[order]
        rank = scores.clip(-(1 << 40)) * n - np.arange(n)
        pick = np.argpartition(-rank, k - 1, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, pick, 1), ids[pick]
    ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products, in the fastest type that holds them."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def _merge(scores: np.ndarray, others: np.ndarray, products: np.ndarray, own: np.ndarray, ids: np.ndarray,
           bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of each row's results so far and of its ``products`` with the vectors ``ids``.

    Products below ``bound`` can't enter the results. Mostly few are left, and only these are sorted.
    """
    n, k = scores.shape
    row, column = np.nonzero(products >= bound[:, None])
    if len(row) > 8 * n * k:
        products = products.astype(np.int64)
        products[own[:, None] == ids] = _NONE
        new, new_ids = _best(products, ids, k)
        return _best(np.hstack([scores, new]), np.hstack([others, new_ids]), k)
    other = own[row] != ids[column]
    row, column = row[other], column[other]
    if not len(row):
        return scores, others
    rows = np.concatenate([np.repeat(np.arange(n), k), row])
    values = np.concatenate([scores.ravel(), products[row, column].astype(np.int64)])
    names = np.concatenate([others.ravel(), ids[column]])
    order = np.lexsort((names, -values, rows))
    counts = np.bincount(rows, minlength=n)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = order[place < k]
    return values[order].reshape(n, k), names[order].reshape(n, k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, row_id: str = "vec_id",
                 vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` best other rows by inner product.

    Components become ``floor(scale * x)``, so scores are exact integers; ties
    go to the smaller id. Queries are the rows that ``is_query`` holds for. A
    vector that is null or empty, has a null or non-finite component or no id
    takes no part. Shorter vectors count as filled up with zeros. A row is not
    compared with rows of its own id; other repeated vectors all count. Of several
    query rows with one id a single one asks, that of the smallest packed vector.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.col(row_id).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = saved(vectors.where(usable).select(F.col(row_id).cast("long").alias("id"), whole.alias("v"),
                                              F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    square = F.aggregate("v", F.lit(0).cast("double"), lambda s, x: s + x * x)
    size, longest, count = rows.agg(F.max(F.size("v")), F.max(square), F.count("*")).first()
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not count:
        return rows.sparkSession.createDataFrame([], result)

    # No component is longer than its vector.
    kind = next((t for t, most in (("i1", 127), ("<i2", 32767), ("<i4", (1 << 31) - 1)) if longest <= most ** 2), "<i8")

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.hstack([v, np.sqrt(np.maximum(0, longest - (v * v).sum(axis=1)))[:, None]])

    look = rows.sample(min(1.0, 2 * FIRST_LOOK / count), 3).select("id", "v").limit(FIRST_LOOK).toArrow()
    look_ids, look_vectors = look["id"].to_numpy(), matrix(look["v"], size)
    pivots = lifted(look_vectors[:PIVOTS]) if len(look) else np.zeros((1, size + 1))

    def distances(points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(0, squares))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1), size)
            to = distances(lifted(v))
            nearest = to.argmin(axis=1)
            packed = v.astype(kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(nearest.astype(np.int32)),
                pa.array(to[np.arange(len(v)), nearest]), pa.array([row.tobytes() for row in packed], pa.binary())],
                ["id", "asks", "pivot", "distance", "packed"])

    keys = saved(rows.mapInArrow(keyed, "id bigint, asks boolean, pivot int, distance double, packed binary"), "keys")

    def unpack(packed: bytes, n: int) -> np.ndarray:
        return np.frombuffer(packed, kind).reshape(n, size)

    def blocks(rows_each: int):
        """Pack sorted rows into blocks of one pivot."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pivot, distance = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                ids, packed = batch.column(0).to_numpy().astype("<i8"), batch.column(4).to_pylist()
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)])).tolist()
                out = []
                for low, high in zip(cuts[:-1], cuts[1:]):
                    for a in range(low, high, rows_each):
                        b = min(a + rows_each, high)
                        out.append({"pivot": int(pivot[a]), "low": distance[a:b].min(), "high": distance[a:b].max(),
                                    "ids": ids[a:b].tobytes(), "data": b"".join(packed[a:b])})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
                    ("ids", pa.binary()), ("data", pa.binary())]))
        return run

    block = "pivot int, low double, high double, ids binary, data binary"
    bands = max(-(-count // BAND_ROWS), min(LEAST_BANDS, -(-count // RING_ROWS)))
    rings = saved(keys.repartitionByRange(bands, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance")
                  .mapInArrow(blocks(RING_ROWS), block).withColumn("band", F.spark_partition_id()), "rings")

    def first_worst(ids: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Each query's k-th best score within the first look."""
        if len(look_ids) < k:
            return np.full(len(v), _NONE)
        scores = _products(v, look_vectors).astype(np.int64)
        scores[ids[:, None] == look_ids] = _NONE
        return _best(scores, look_ids, k)[0][:, -1]

    def reach(v: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Within this distance lies all that can still enter the results."""
        squares = (v.astype(float) ** 2).sum(1) + longest - 2.0 * worst
        return np.where(worst == _NONE, np.inf, np.sqrt(np.maximum(0, squares)) * (1 + SLACK) + SLACK * longest ** 0.5)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each query's first bound, and the distances from every pivot at which rings matter to the block."""
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                v = unpack(row["data"], len(ids))
                worst = first_worst(ids, v)
                to, within = distances(np.hstack([v, np.zeros((len(v), 1))])), reach(v, worst)[:, None]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([row["ids"]]), "data": pa.array([row["data"]]),
                    "worst": pa.array([worst.astype("<i8").tobytes()]), "pivots": pa.array([[
                        {"at": at, "near": near, "far": far, "centre": centre} for at, (near, far, centre) in enumerate(
                            zip((to - within).min(0).tolist(), (to + within).max(0).tolist(), to.mean(0).tolist()))]],
                        pa.list_(pa.struct([("at", pa.int32()), ("near", pa.float64()), ("far", pa.float64()),
                                            ("centre", pa.float64())])))})

    # Repeated query rows would share the ranks of one id among copies of the same results.
    questions = keys.where("asks").groupBy("id").agg(F.min(F.struct("packed", "asks", "pivot", "distance")).alias("q"))
    questions = questions.select("id", "q.asks", "q.pivot", "q.distance", "q.packed")
    groups = max(1, -(-keys.where("asks").count() // GROUP_ROWS))
    asking = saved(questions.repartitionByRange(groups, "pivot", "distance", "id")
                   .sortWithinPartitions("pivot", "distance").mapInArrow(blocks(QUERY_ROWS), block)
                   .mapInArrow(bounded, "ids binary, data binary, worst binary, "
                                        "pivots array<struct<at int, near double, far double, centre double>>")
                   .withColumn("group", F.spark_partition_id()), "queries")
    # A few numbers per group and pivot, saved so that the planner knows how small they are.
    need = saved(asking.select("group", F.inline("pivots")).groupBy("group", "at").agg(
        F.min("near").alias("near"), F.max("far").alias("far"), F.avg("centre").alias("centre")), "needs")
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("centre"), F.col("centre") - F.col("high"))
    visits = rings.join(need, (F.col("at") == F.col("pivot")) & (F.col("low") <= F.col("far"))
                        & (F.col("high") >= F.col("near"))).select(
        "group", "band", gap.alias("gap"), "pivot", "low", "high", "ids", "data", F.lit(None).cast("binary").alias("worst"))
    # Queries have no gap, so they come before the rings of their group and band.
    everywhere = asking.select("group", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "ids", "data", "worst")
    tasks = min(groups * bands, MOST_TASKS)
    cells = (visits.unionByName(everywhere, allowMissingColumns=True)
             .repartitionById(tasks, ((F.col("group").cast("long") * bands + F.col("band")) % tasks).cast("int"))
             .sortWithinPartitions("group", "band", F.col("gap").asc_nulls_first()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, states = None, []

        def results() -> Iterator[pa.RecordBatch]:
            for ids, _, _, scores, others, start in states:
                keep = (scores != _NONE) & (scores >= start[:, None])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, keep.sum(1))), pa.array(others[keep]), pa.array(scores[keep])],
                    ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if (row["group"], row["band"]) != now:
                    yield from results()
                    now, states = (row["group"], row["band"]), []
                found = np.frombuffer(row["ids"], "<i8")
                data = unpack(row["data"], len(found))
                if row["worst"] is not None:
                    states.append([found, data, distances(np.hstack([data, np.zeros((len(data), 1))])),
                                   np.full((len(data), k), _NONE), np.full((len(data), k), -1),
                                   np.frombuffer(row["worst"], "<i8")])
                    continue
                for state in states:
                    ids, v, to, scores, others, start = state
                    bound = np.maximum(start, scores[:, -1])
                    within, away = reach(v, bound), to[:, row["pivot"]]
                    open_to = np.flatnonzero((row["low"] - away <= within) & (away - row["high"] <= within))
                    if len(open_to):
                        scores[open_to], others[open_to] = _merge(
                            scores[open_to], others[open_to], _products(v[open_to], data), ids[open_to], found, bound[open_to])
        yield from results()

    found = cells.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
