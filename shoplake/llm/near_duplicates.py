"""Documents whose word shingles overlap, by a Jaccard join over groups of similar documents.

Comparing every pair of documents is out of the question, and so is listing all
pairs of a much copied text. The join therefore works on groups:

1. Documents with equal shingle sets are one set.
2. Min-hash bands bring similar sets together in a cluster. A linked pair fails
   to meet with a probability below ``MISSED``.
3. Within a cluster the sets are arranged in small groups, each with the union
   of its shingles. What a set shares with a union bounds what it can share with
   any member, so only groups that pass the bound are opened and counted exactly.
4. Links are passed on as a tree per cluster, never as all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.storage import saved
from shoplake.llm.words import NON_SPACE, gram_hashes, gram_starts, iter_words, mix

BAND_ROWS = 6
MISSED = 1e-7

#: Sets that share one token union, and how much of a cluster one task takes on.
GROUP_SETS, BLOCK_SETS, BLOCK_SHINGLES = 32, 1024, 750_000
#: Shingles that are laid out as a dense matrix at a time.
COLUMNS = 4096


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingle hashes in order within each row, row offsets) by slice of rows.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    for words in iter_words(column, NON_SPACE):
        at = np.flatnonzero(gram_starts(words, size))
        hashes, rows = gram_hashes(words.hashes, size)[at], words.row_of_word()[at]
        for short in range(1, size):
            few = np.flatnonzero(words.counts == short)
            if len(few):
                hashes = np.concatenate((hashes, gram_hashes(words.hashes, short)[words.rows[few]]))
                rows = np.concatenate((rows, few))
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        if len(rows):
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))
            hashes, rows = hashes[new], rows[new]
        yield words.first_row, hashes, np.searchsorted(rows, np.arange(len(words.counts) + 1))


def _bands(hashes: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """One key per set and band: the set's minima under ``BAND_ROWS`` random orders."""
    random = np.random.RandomState(11)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for _ in range(BAND_ROWS):
            factor, shift = random.randint(0, 1 << 32, 2, dtype=np.uint64).astype(np.uint32)
            least = np.minimum.reduceat(low * (factor | np.uint32(1)) + shift, starts)
            key = mix(key ^ least) + np.uint64(band)
        keys[:, band] = key
    return keys


def _sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """(id, n, digest of the set, band keys) per row of (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in shingle_sets(batch.column(1), size):
                counts = np.diff(rows)
                full = np.flatnonzero(counts)
                digest = np.zeros((2, len(counts)), np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if len(full):
                    digest[0, full] = np.add.reduceat(hashes, rows[full])
                    digest[1, full] = np.add.reduceat(mix(hashes), rows[full])
                    keys = _bands(hashes, rows[full], bands)
                ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, bands, 0))))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)), pa.array(counts.astype(np.int64)),
                    pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "n", "digest", "check", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n bigint, digest bigint, check bigint, bands array<bigint>")


def _members(docs: DataFrame, size: int) -> DataFrame:
    """The shingle set of each clustered document, packed, with its cluster's columns."""
    kept = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in shingle_sets(batch.column("text"), size):
                packed = [hashes[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
                part = batch.slice(first, len(packed))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(packed, pa.binary())],
                                                 [f.name for f in kept] + ["shingles"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{schema}, shingles binary")


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first position of a set it is linked with, directly or through others.

    Two sets are linked if they share ``percent`` of their union at least.
    """
    sizes = np.array([len(s) for s in sets])
    # Similar sets share their smallest hashes, so sorting by these puts them into one group.
    order = np.argsort([s[0] for s in sets], kind="stable")
    every = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    _, column, seen = np.unique(every, return_inverse=True, return_counts=True)
    common = seen[column] > 1  # a shingle of one set only adds to no overlap
    owner, column = owner[common], (np.cumsum(seen > 1) - 1)[column[common]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    sizes, n = sizes[order], len(sets)
    groups = np.arange(0, n, GROUP_SETS)

    def matrices() -> Iterator[np.ndarray]:
        width = int(column[-1]) + 1 if len(column) else 0
        for low in range(0, width, COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            dense = np.zeros((n, min(COLUMNS, width - low)), np.float32)
            dense[owner[a:b], column[a:b] - low] = 1
            yield dense

    bound = np.zeros((n, len(groups)), np.float32)
    for dense in matrices():
        bound += dense @ np.maximum.reduceat(dense, groups).T
    opened = 100 * bound >= percent * sizes[:, None]
    shared = np.zeros((n, n), np.float32)
    queries = [np.flatnonzero(opened[:, g]) for g in range(len(groups))]
    for dense in matrices() if opened.any() else ():
        for g, asking in zip(groups, queries):
            if len(asking):
                shared[asking, g:g + GROUP_SETS] += dense[asking] @ dense[g:g + GROUP_SETS].T
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    links |= links.T
    np.fill_diagonal(links, True)
    labels = order.copy()
    while True:
        lower = np.where(links, labels[None, :], n).min(axis=1)
        if (lower == labels).all():
            break
        labels = lower
    result = np.empty(n, np.int64)
    result[order] = labels
    return result


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Edges that join the linked sets of each cluster."""
    kind = members.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        clusters, ids = table["cluster"].to_numpy(), table["id"]
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        starts = np.concatenate(([0], np.flatnonzero(clusters[1:] != clusters[:-1]) + 1, [len(clusters)]))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if high - low > 1:
                labels = linked_labels(sets[low:high], percent)
                other = np.flatnonzero(labels != np.arange(high - low))
                a.append(other + low)
                b.append(labels[other] + low)
        return pa.table({"a": ids.take(pa.array(np.concatenate(a))), "b": ids.take(pa.array(np.concatenate(b)))})

    return members.groupBy("task", "low", "high").applyInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    A document's set holds the distinct runs of ``words`` words, lower-cased in
    ASCII, split at ASCII white space; with fewer words the whole text is one.
    Documents are linked where their sets share ``percent`` of their union at
    least, and a component is named by the smallest id that links lead to.

    A null, empty or blank text has no shingles and stands alone. Repeated rows
    are all returned. Rows of one id belong together, whatever their texts; a
    row without an id has no component. ``doc_id`` must be an integer column.
    """
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = saved(_sketches(source, words, bands), "sketches")
    filled = sketches.where("n > 0 AND id IS NOT NULL")
    sets = filled.groupBy("n", "digest", "check").agg(F.min("id").alias("head"), F.first("bands").alias("bands"))
    keys = saved(sets.select("head", F.explode("bands").alias("key")), "band-keys")
    centres = keys.groupBy("key").agg(F.min("head").alias("centre"), F.max("head").alias("last"))
    # A set meets one centre per band at most. All of these are tied to the least
    # one: sets with the same centres then share their edges, save one each.
    met = (keys.join(centres.where("centre < last").select("key", "centre"), "key").where("head != centre")
           .groupBy("head").agg(F.min("centre").alias("least"), F.collect_set("centre").alias("centres")))
    similar = (met.select(F.explode(F.array_append("centres", F.col("head"))).alias("a"), F.col("least").alias("b"))
               .where("a != b").distinct())
    clusters = components(similar)

    heads = filled.select("id", "n").groupBy("id").agg(F.max("n").alias("n"))
    placed = clusters.join(heads, F.col("node") == F.col("id")).select("id", F.col("component").alias("cluster"), "n")
    loads = placed.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).select(
        F.col("cluster").alias("of"), F.greatest(F.ceil(F.col("sets") / BLOCK_SETS),
                                                 F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = saved(placed.join(loads, F.col("cluster") == F.col("of")).select("id", "cluster", "n", "blocks"), "clusters")
    bins = int(placed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // BLOCK_SHINGLES * 2 + 16
    members = _members(source.join(placed.drop("n"), "id"), words)
    # A cluster that fits one task shares it with others. A larger one is cut
    # into blocks, and a task takes two of them.
    block = F.pmod(F.xxhash64("id"), "blocks")
    members = (members.withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("id", "cluster", "shingles",
                       F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(
                           -1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("task"),
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    # Documents of one set are linked through its head.
    joined = components(_links(members, percent))
    by_set = sets.select("n", "digest", "check", "head").join(joined, F.col("head") == F.col("node"), "left").select(
        F.col("n").alias("set_n"), F.col("digest").alias("set_digest"), F.col("check").alias("set_check"),
        F.coalesce("component", "head").alias("component"))
    return sketches.select("id", "n", "digest", "check").join(
        by_set, (F.col("n") == F.col("set_n")) & (F.col("digest") == F.col("set_digest"))
        & (F.col("check") == F.col("set_check")), "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component, that of the smallest id; rows without an id stay.

    Where several rows have that id, one of them is kept.
    """
    found = saved(near_duplicates(docs, words, percent).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
        .where("doc_id != component_id OR rows > 1"), "near-duplicates")
    kept = docs.join(found.select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("doc_id = component_id").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
