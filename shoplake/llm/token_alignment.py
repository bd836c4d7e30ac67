"""Which tokens of two tokenizers cover the same text, and how often each pair does so in all documents.

The tokens of a text are laid side by side by their bytes. Wherever a token of
either side ends, a new link begins: the pair of tokens that cover the bytes up to
there. Where tokens of both sides end together, a group is complete.

How often a pair is linked comes from an inverted index. Documents are numbered in
chunks, and for every pair a chunk holds a bitmap of the documents with that link, and
further bitmaps, one per binary digit, for how many more such links a document has. A
bitmap is a list of document numbers while that is shorter. The bitmaps of all slices of a chunk
are merged, and their set bits, weighted by digit, add up to the links of a pair. With these
counts the bitmaps serve once more, as postings: they say which documents get a pair's score.
So one row per pair and chunk is shuffled, not one per link.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.llm.tokens import SLICE_BYTES, KnownPieces, Vocabulary, encode_slice
from shoplake.llm.words import text_slices

RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: A chunk ends at so many documents, as their numbers have 16 bits, or at so many links, which bounds its memory.
CHUNK_DOCUMENTS, CHUNK_LINKS = 1 << 16, 1 << 21
#: The bitmap of documents that have a pair at all; planes from 0 on hold the digits of how many more links there are.
PRESENT = -1


class Pieces(KnownPieces):
    """A sentencepiece model; an id beyond its own stands for a piece of text that it can't spell."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.none = len(names)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(names)]
        self.lengths_of = np.array([len(b) for b in self.bytes])
        # If spaces only begin pieces, no piece reaches across the start of a run of spaces.
        self.cut = not any("▁" in p.lstrip("▁") for p in names)

    def encode_new(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [data[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
        found = []
        # The model itself puts a space before each text, but not before an empty one.
        for text, ids in zip(texts, self.model.encode([t[1:].decode("utf-8", "replace") for t in texts], num_threads=1)):
            ids = ids or [self.model.piece_to_id("▁")]
            found.append(ids if b"".join(map(self.bytes.__getitem__, ids)) == text else [self.none])
        return np.array([i for ids in found for i in ids]), np.array([len(ids) for ids in found])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each beginning with a space; where each text's ids begin; which
        texts the ids spell exactly."""
        new = np.zeros(len(data), bool)
        if self.cut:
            new[1:] = (data[1:] == 32) & (data[:-1] != 32)
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        ids, rows = self.encode_pieces(data, np.flatnonzero(new), offsets)
        wrong = np.concatenate(([0], np.cumsum(ids == self.none)))
        return ids, rows, np.diff(wrong[rows]) == 0


class Aligner:
    """Both tokenizers, and the texts of their ids with each separator."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        self.a, self.b = Vocabulary(ranks), Pieces(pieces)
        self.lengths = np.zeros(self.a.none, np.int64)
        for rank, token in self.a.tokens.items():
            self.lengths[rank] = len(token)
        self.names = np.array([f"{i}{mark}" for i in range(max(len(self.lengths), len(self.b.bytes))) for mark in ",|;"],
                              object)

    def align(self, data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
        """Counts and digests per text, then text and pair of every link; a pair is a * size of b + b."""
        n = len(offsets) - 1
        if not len(data):
            return {**{c: np.zeros(n, np.int64) for c in COUNTS}, "groups": [""] * n}, *np.zeros((2, 0), np.int64)
        a, rows_a = encode_slice(self.a, data, offsets)
        b, rows_b, exact = self.b.encode(data, offsets)
        a, b = a[np.repeat(exact, np.diff(rows_a))].astype(np.int64), b[np.repeat(exact, np.diff(rows_b))].astype(np.int64)
        n_a, n_b = np.where(exact, np.diff(rows_a), 0), np.where(exact, np.diff(rows_b), 0)
        stops = np.cumsum(np.where(exact, np.diff(offsets), 0))
        size = int(stops[-1]) + 1
        end_a, end_b = np.cumsum(self.lengths[a]), np.cumsum(self.b.lengths_of[b])
        marks = np.zeros((2, size), bool)
        marks[0, end_a] = marks[1, end_b] = True
        shared = marks[0] & marks[1]
        ends = np.flatnonzero(marks[0] | marks[1])
        # The token over a link is the one after all that end before it.
        link_a, link_b = (a[(np.cumsum(marks[0]) - marks[0])[ends]], b[(np.cumsum(marks[1]) - marks[1])[ends]])
        groups = np.cumsum(shared)
        per_text = lambda upto: np.diff(np.concatenate(([0], upto[stops])))
        text = np.searchsorted(stops, ends)
        before = groups - shared
        order = np.argsort(np.concatenate((2 * before[end_a], 2 * before[end_b] + 1)), kind="stable")
        named = np.concatenate((3 * a + shared[end_a], 3 * b + 2 * shared[end_b]))[order]
        words, cuts = self.names[named].tolist(), np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        digests = [hashlib.sha256("".join(words[i:j])[:-1].encode()).hexdigest() if j > i else ""
                   for i, j in zip(cuts[:-1], cuts[1:])]
        return ({"n_a": n_a, "n_b": n_b, "n_groups": per_text(groups), "n_links": np.bincount(text, minlength=n),
                 "groups": digests}, text, link_a * len(self.b.bytes) + link_b)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: A row is a document, or a bitmap of one pair in one chunk.
_DOCUMENT = [("place", pa.int32()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string())]
_BITMAP = [("pair", pa.int64()), ("plane", pa.int32()), ("documents", pa.int32()), ("dense", pa.bool_()),
           ("bits", pa.binary())]


@lru_cache(1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def bitmaps(pairs: np.ndarray, documents: np.ndarray, size: int) -> Iterator[list[pa.Array]]:
    """The bitmaps of one chunk, from the pair and the document number of each of its links; one list per plane."""
    keys, links = np.unique(pairs << 16 | documents, return_counts=True)
    more = links - 1
    for plane in range(PRESENT, int(more.max(initial=0)).bit_length()):
        some = keys if plane == PRESENT else keys[more >> plane & 1 == 1]
        if not len(some):
            continue
        pair, place = some >> 16, (some & 0xFFFF).astype("<u2")
        starts = np.concatenate(([0], np.flatnonzero(np.diff(pair)) + 1))
        ends = np.append(starts[1:], len(some))
        width = -(-size // 8)
        dense = 2 * (ends - starts) > width
        parts, done = [], 0
        for i in np.flatnonzero(dense).tolist():
            bits = np.zeros(size, bool)
            bits[place[starts[i]:ends[i]]] = True
            parts += [place[done:starts[i]].tobytes(), np.packbits(bits).tobytes()]
            done = ends[i]
        parts.append(place[done:].tobytes())
        cuts = np.concatenate(([0], np.cumsum(np.where(dense, width, 2 * (ends - starts))))).astype(np.int32)
        yield [pa.array(pair[starts]), pa.array(np.full(len(starts), plane, np.int32)),
               pa.array((ends - starts).astype(np.int32)), pa.array(dense),
               pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(b"".join(parts))])]


def add_scores(sums: np.ndarray, bits: pa.Array, dense: np.ndarray, scores: np.ndarray) -> None:
    """Add each bitmap's row of ``scores`` to the rows of ``sums`` of its documents."""
    sparse = np.flatnonzero(~dense)
    lists = bits.take(pa.array(sparse)).to_pylist()
    places = np.frombuffer(b"".join(lists), "<u2")
    per_place = np.repeat(scores[sparse], [len(x) // 2 for x in lists], axis=0)
    for column in range(scores.shape[1]):
        np.add.at(sums[:, column], places, per_place[:, column])
    for i in np.flatnonzero(dense).tolist():
        sums[np.flatnonzero(np.unpackbits(np.frombuffer(bits[i].as_py(), np.uint8)))] += scores[i]


def index_links(docs: DataFrame, row_id: str = "doc_id", text: str = "text", ranks: str | None = None,
                pieces: str | None = None) -> DataFrame:
    """The documents with their counts, and the bitmaps of all pairs, as one saved table.

    ``ranks`` and ``pieces`` are the files of the two tokenizers on the driver's machine.
    Rows with a ``pair`` are bitmaps, the others are documents.
    """
    spark = docs.sparkSession
    files = []
    for path, name in ((ranks, RANKS_FILE), (pieces, PIECES_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    spaced = F.when(F.col(text) != "", F.concat(F.lit(" "), F.col(text)))
    source = docs.select(F.col(row_id).alias("id"), spaced.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*(f.value for f in files))
        chunk, place = TaskContext.get().partitionId() << 32, 0
        links: list[tuple[np.ndarray, np.ndarray]] = []

        def row_batch(kind: pa.DataType, ids: pa.Array | None, document: list | None, bitmap: list | None) -> pa.RecordBatch:
            n = len((document or bitmap)[0])
            columns = [pa.array(np.full(n, chunk)), ids if ids is not None else pa.nulls(n, kind)]
            for values, fields in ((document, _DOCUMENT), (bitmap, _BITMAP)):
                columns += values or [pa.nulls(n, t) for _, t in fields]
            return pa.RecordBatch.from_arrays(columns, ["chunk", "id", *[name for name, _ in _DOCUMENT + _BITMAP]])

        def close() -> Iterator[pa.RecordBatch]:
            if links:
                for rows in bitmaps(*(np.concatenate(x) for x in zip(*links)), place):
                    yield row_batch(kind, None, None, rows)
                links.clear()

        kind = pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                n = len(offsets) - 1
                if place + n > CHUNK_DOCUMENTS or sum(len(p) for p, _ in links) > CHUNK_LINKS:
                    yield from close()
                    chunk, place = chunk + 1, 0
                counts, document, pair = aligner.align(data, offsets)
                yield row_batch(kind, batch.column(0).slice(first, n), [
                    pa.array(np.arange(place, place + n, dtype=np.int32)),
                    *[pa.array(counts[c].astype(np.int64)) for c in COUNTS], pa.array(counts["groups"], pa.string())], None)
                if len(pair):
                    links.append((pair, document + place))
                place += n
        yield from close()

    id_type = source.schema["id"].dataType.simpleString()
    return saved(source.mapInArrow(run, (
        f"chunk bigint, id {id_type}, place int, {', '.join(f'{c} bigint' for c in COUNTS)}, groups_sha256 string, "
        "pair bigint, plane int, documents int, dense boolean, bits binary")), "links")


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, documents, links) for each pair of tokens that is linked anywhere."""
    weight = F.pow(F.lit(2), F.greatest("plane", F.lit(0))).cast("long")
    return index.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == PRESENT, F.col("documents"))).alias("documents"),
        F.sum(F.col("documents") * weight).alias("links"))


def align_tokenizers(docs: DataFrame, row_id: str = "doc_id", text: str = "text", ranks: str | None = None,
                     pieces: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each text fit together, and how usual their links are.

    A is a byte-level vocabulary in the form of ranks, applied to the text with a space before it, B
    a sentencepiece model, which adds that space itself. Two tokens link where their
    bytes overlap. Columns per row: its id, ``n_a`` and ``n_b`` tokens, ``n_groups`` between common ends,
    ``n_links``; ``n_best``, the links that are as frequent in all documents as any of their B
    token; ``count_sum``, the frequencies of all links together; and ``groups_sha256`` of
    the ids as ``a,a|b;a|b,b``. Null and empty texts, and texts that B can't
    spell, have zeros and an empty digest. Every row counts, repeated ones too.
    """
    index = index_links(docs, row_id, text, ranks, pieces)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        size_b = sentencepiece.SentencePieceProcessor(model_proto=file.read()).get_piece_size()
    counts = pair_counts(index).select("pair", "links", (F.col("pair") % size_b).alias("b"))
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    scores = counts.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    postings = (index.where("pair IS NOT NULL").select("chunk", "pair", "plane", "dense", "bits").join(scores, "pair")
                .select("chunk", "plane", "dense", "bits", "links", "best"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, np.zeros((CHUNK_DOCUMENTS, 2), np.int64)

        def results() -> pa.RecordBatch:
            place = np.flatnonzero(sums.any(axis=1))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), now)), pa.array(place.astype(np.int32)), pa.array(sums[place, 0]),
                 pa.array(sums[place, 1])], ["chunk", "place", "count_sum", "n_best"])

        for batch in batches:
            chunk = batch.column(0).to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(chunk)) + 1, [len(chunk)])).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b == a:
                    continue
                if chunk[a] != now:
                    if now is not None:
                        yield results()
                    now, sums[:] = chunk[a], 0
                part = batch.slice(a, b - a)
                weight = 1 << np.maximum(part.column(1).to_numpy(), 0).astype(np.int64)
                add_scores(sums, part.column(3), part.column(2).to_numpy(zero_copy_only=False),
                           np.stack([part.column(4).to_numpy() * weight, part.column(5).to_numpy() * weight], axis=1))
        if now is not None:
            yield results()

    scored = postings.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        score, "chunk bigint, place int, count_sum bigint, n_best bigint")
    zero = F.lit(0).cast("long")
    return index.where("pair IS NULL").join(scored, ["chunk", "place"], "left").select(
        F.col("id").alias(row_id), *COUNTS, F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
