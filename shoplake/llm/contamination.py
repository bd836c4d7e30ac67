"""Benchmark passages in training documents, found by winnowed fingerprints.

Both sides are fingerprinted alike: of every few consecutive word-group hashes
the smallest is kept. Two texts that share a passage of ``WINDOW`` words keep at
least one fingerprint in common inside it, so joining the fingerprints misses no
shared passage. Each match is then extended word by word to both sides, which
settles exactly what is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.llm.words import ALPHANUMERIC, Words, gram_hashes, gram_starts, iter_words

#: A shared run of so many words counts as a leak.
WINDOW = 10
#: Words in a fingerprint, and the words to each side that a window around it can reach.
GRAM = 5
REACH = WINDOW - GRAM

#: Largest filter of benchmark fingerprints, in bits. With more fingerprints it
#: lets more document fingerprints through to the join; none is lost.
FILTER_BITS = 27

_SPOT = "struct<gram:bigint,start:int,words:array<bigint>>"
#: Stand for words beyond either end of a text; they differ, so they never match.
_NO_WORD = {"document": -1, "item": -2}


def winnow(words: Words) -> np.ndarray:
    """Positions of the word groups that fingerprint the texts.

    Of each ``REACH + 1`` consecutive groups the one of smallest hash is kept,
    the last one on a tie. Texts shorter than ``WINDOW`` keep none.
    """
    starts = np.flatnonzero(gram_starts(words, WINDOW))
    grams = gram_hashes(words.hashes, GRAM)
    least, at = grams[starts], starts.copy()
    for j in range(1, REACH + 1):
        here = grams[starts + j]
        lower = here <= least
        least = np.where(lower, here, least)
        at[lower] = starts[lower] + j
    kept = np.zeros(len(words.hashes), bool)
    kept[at] = True
    return np.flatnonzero(kept)


def _spots(words: Words, short_sizes: list[int], passes, pad: int) -> tuple[np.ndarray, ...]:
    """Fingerprints as (word position, hash, context words, words in each context).

    A winnowed group comes with the words that a window around it can reach.
    For each of ``short_sizes`` every run of that many words is a fingerprint
    too, so that benchmark items shorter than a window are found whole.
    """
    values = (words.hashes >> np.uint64(1)).astype(np.int64)
    rows = words.row_of_word()
    found = []
    at = winnow(words)
    marks = gram_hashes(words.hashes, GRAM)[at] >> np.uint64(1)
    keep = passes(marks)
    at, marks = at[keep], marks[keep]
    near = at[:, None] + np.arange(-REACH, GRAM + REACH)
    low, high = words.rows[rows[at]][:, None], words.rows[rows[at] + 1][:, None]
    context = np.where((near >= low) & (near < high), values[np.clip(near, 0, max(0, len(values) - 1))], pad)
    found.append((at, marks, context.reshape(-1), np.full(len(at), GRAM + 2 * REACH)))
    for size in short_sizes:
        at = np.flatnonzero(gram_starts(words, size))
        marks = gram_hashes(words.hashes, size)[at] >> np.uint64(1)
        keep = passes(marks)
        at, marks = at[keep], marks[keep]
        found.append((at, marks, values[at[:, None] + np.arange(size)].reshape(-1), np.full(len(at), size)))
    at, marks, context, sizes = (np.concatenate(x) for x in zip(*found))
    return at, marks.astype(np.int64), context, sizes


def _spot_lists(words: Words, at, marks, context, sizes) -> pa.Array:
    """One list of fingerprints per row."""
    rows = words.row_of_word()[at]
    order = np.argsort(rows, kind="stable")
    begins = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    lengths = sizes[order]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    take = np.repeat(begins[order] - ends[:-1], lengths) + np.arange(ends[-1])
    spot = pa.StructArray.from_arrays([
        pa.array(marks[order]),
        pa.array((at - words.rows[words.row_of_word()[at]])[order].astype(np.int32)),
        pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(context[take])),
    ], ["gram", "start", "words"])
    per_row = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(words.rows) - 1))))
    return pa.ListArray.from_arrays(per_row.astype(np.int32), spot)


def _fingerprints(texts: DataFrame, row_id: str, text: str, side: str, short_sizes: list[int],
                  passes) -> DataFrame:
    """(id, n_words, fold, spots) per row; ``fold`` tells texts of equal id apart."""
    pad = _NO_WORD[side]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in iter_words(batch.column(1), ALPHANUMERIC):
                counts = words.counts
                sizes = short_sizes
                if side == "item":  # only whole items shorter than a window stand for themselves
                    sizes = sorted({int(c) for c in counts if 0 < c < WINDOW})
                at, marks, context, lengths = _spots(words, sizes, passes, pad)
                if side == "item":
                    whole = counts[words.row_of_word()[at]]
                    keep = (whole == lengths) | (whole >= WINDOW) & (lengths == GRAM + 2 * REACH)
                    context = context[np.repeat(keep, lengths)]
                    at, marks, lengths = at[keep], marks[keep], lengths[keep]
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                    words.hashes * (np.arange(len(words.hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))))
                first = words.rows[:-1].astype(np.uint64) * np.uint64(2)
                plain = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes)))
                fold = (sums[words.rows[1:]] - sums[words.rows[:-1]]
                        - first * (plain[words.rows[1:]] - plain[words.rows[:-1]]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_row, len(counts)), pa.array(counts.astype(np.int64)),
                    pa.array(fold.astype(np.int64)), _spot_lists(words, at, marks, context, lengths)],
                    ["id", "n_words", "fold", "spots"])

    kind = texts.schema[row_id].dataType.simpleString()
    return texts.select(F.col(row_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_words bigint, fold bigint, spots array<{_SPOT}>")


def _filter_of(marks: DataFrame) -> tuple[int, np.ndarray]:
    """A bitmap of the benchmark's fingerprints, at most 2**FILTER_BITS bits."""
    bits = min(FILTER_BITS, max(16, int(marks.count() * 16).bit_length()))
    cell = F.col("gram").bitwiseAND((1 << bits) - 1)
    cells = (marks.groupBy(F.shiftright(cell, 5).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(31).cast("int"))).alias("set"))
             .toArrow())
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    bitmap[cells["cell"].to_numpy()] = cells["set"].to_numpy().astype(np.uint32)
    return bits, bitmap


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with benchmark items.

    A document word is hit if it lies in a run of ``WINDOW`` words that some
    item also has, or in an occurrence of a whole item of fewer words. Words
    are runs of ASCII letters and digits and non-ASCII characters, with ASCII
    letters lower-cased.

    Returns (doc_id, n_words, n_hit, spans, items): spans are the hit
    [start, end) word ranges, overlaps not merged, and items the ids of all
    items found. Null and empty texts have no words and no hits. Rows equal in
    id and words give one row; rows of one id with other words stay apart. An
    item without words is never found, and one without an id is found but not
    listed. An empty benchmark hits nothing.
    """
    items = _fingerprints(benchmark, item_id, item_text, "item", [], lambda marks: np.ones(len(marks), bool))
    # Equal passages of different items are one row here, so a much repeated
    # passage does not multiply the matches.
    marks = saved(items.select("id", F.explode("spots").alias("spot"))
                  .groupBy("spot.gram", "spot.words").agg(F.collect_set("id").alias("items")), "benchmark-marks")
    short_sizes = [r[0] for r in marks.select(F.size("words")).distinct().collect() if r[0] < WINDOW]
    bits, bitmap = _filter_of(marks)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    mask = np.uint64((1 << bits) - 1)

    def passes(grams: np.ndarray) -> np.ndarray:
        cell = grams & mask
        return (shared.value[cell >> np.uint64(5)] >> (cell & np.uint64(31)).astype(np.uint32)) & 1 == 1

    found = _fingerprints(docs, doc_id, text, "document", sorted(short_sizes), passes)
    spots = found.select("id", "n_words", "fold", F.explode_outer("spots").alias("spot"))
    spots = spots.select("id", "n_words", "fold", "spot.gram", "spot.start", F.col("spot.words").alias("own"))
    joined = spots.join(marks, (spots.gram == marks.gram) & (F.size("own") == F.size("words")), "left")

    def run_length(places: list[int]):
        """How many of the context words at these places match before the first that doesn't."""
        length = F.lit(len(places))
        for n, i in reversed(list(enumerate(places))):
            length = F.when(F.get("own", F.lit(i)) == F.get("words", F.lit(i)), length).otherwise(n)
        return length

    left = run_length(list(range(REACH - 1, -1, -1)))
    right = run_length(list(range(REACH, GRAM + 2 * REACH)))
    long = F.size("words") == GRAM + 2 * REACH
    span = (F.when(long & (right >= GRAM) & (left + right >= WINDOW),
                   F.struct((F.col("start") - left).alias("start"), (F.col("start") + right).alias("end")))
            .when(~long & (F.col("own") == F.col("words")),
                  F.struct(F.col("start"), (F.col("start") + F.size("words")).alias("end"))))
    hits = joined.select("id", "n_words", "fold", span.alias("span"), "items")
    merged = hits.groupBy("id", "n_words", "fold").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items"))))))
        .alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach")),
        lambda seen, s: F.struct(
            (seen.hit + F.greatest(F.lit(0), s.end - F.greatest(s.start, seen.reach))).cast("long").alias("hit"),
            F.greatest(seen.reach, s.end).alias("reach")),
        lambda seen: seen.hit)
    return merged.select(F.col("id").alias(doc_id), "n_words", covered.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark.

    Of documents with one id, all go if any is hit; documents without an id stay.
    """
    hit = find_contamination(docs, benchmark, doc_id, text).where("n_hit > 0").select(doc_id).distinct()
    return docs.join(saved(hit, "contaminated"), doc_id, "left_anti")
