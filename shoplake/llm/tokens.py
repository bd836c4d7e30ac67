"""Byte-level BPE token ids for whole texts, and back.

Texts are split before merging as the rank file's pattern demands: English
contractions, runs of letters, of digits or of other characters, each with one
leading space, and runs of white space. No regular expression runs. Characters
are looked up in a table of classes, and boundaries follow from neighbouring
classes; contractions, which depend on more than one neighbour, come from a scan
that composes one small transition function per character. Equal pieces of a
slice of text are merged once, and all of them together.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import slice_hashes, text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

OTHER, LETTER, NUMBER, SPACE, WHITE = range(5)
#: White space other than the plain space, as Unicode defines it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters and numbers that came with Unicode 16, first and last of each range.
# Tokenizers know them; Python's own tables may be older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]

#: Merged pieces that a worker remembers before it starts anew; this bounds its memory.
REMEMBERED = 1 << 19
#: Texts that are split together; more than elsewhere, as equal pieces are then merged once.
SLICE_BYTES = 1 << 19
#: Longer pieces are merged one by one with a heap.
LONG_PIECE = 64


@lru_cache(None)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for low, high in ranges:
            table[low:high + 1] = kind
    table[WHITE_SPACE] = WHITE
    table[32] = SPACE
    return table


# A transition function maps the state before a character to the state after
# it. There are four states, so a function is four two-bit numbers in a byte.
PLAIN, ONE_MORE, TWO_MORE, ENDED = range(4)


def _function(after: tuple[int, int, int, int]) -> int:
    return sum(state << 2 * before for before, state in enumerate(after))


#: A letter uses up what a contraction still owes; all else starts afresh.
_STEP = _function((PLAIN, ENDED, ONE_MORE, PLAIN))
_SET = [_function((s,) * 4) for s in range(4)]
_f = np.arange(256)
#: [g, f] is the function "first f, then g".
_COMPOSED = sum(((_f[:, None] >> 2 * (_f[None, :] >> 2 * s & 3)) & 3) << 2 * s for s in range(4)).astype(np.uint8)
_IS_SET = np.isin(_f, _SET)


def scan(functions: np.ndarray) -> np.ndarray:
    """State after each character.

    Composing functions is associative, so each doubling step joins what two
    neighbouring stretches do. It ends once no result depends on the past.
    """
    functions, reach = functions.copy(), 1
    while reach < len(functions) and not _IS_SET[functions].all():
        functions[reach:] = _COMPOSED[functions[reach:], functions[:-reach]]
        reach *= 2
    return functions & 3


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin, in an array of code points whose texts begin at ``rows``."""
    n = len(points)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[rows] = True
    last = first[1:].copy()
    last[-1:] = True
    first = first[:-1]
    before = np.concatenate((np.full(1, WHITE, np.uint8), kind[:-1]))
    before[first] = WHITE
    blank, blank_before = kind >= SPACE, before >= SPACE
    blank_next = np.concatenate((blank[1:], np.ones(1, bool)))
    begins = np.where(
        blank, ~blank_before | ~blank_next & ~last,  # a white run, and its last character before text
        np.where(blank_before, before == WHITE, kind != before))
    begins |= first

    marks = np.flatnonzero((points == 39) & begins)
    if len(marks):
        functions = np.where((kind == LETTER) & ~first, _STEP, _SET[PLAIN]).astype(np.uint8)
        ends = np.append(rows, n)[np.searchsorted(rows, marks, "right")]
        one = np.where(marks + 1 < ends, points[np.minimum(marks + 1, n - 1)], 0)
        two = np.where(marks + 2 < ends, points[np.minimum(marks + 2, n - 1)], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        functions[marks[single]] = _SET[ONE_MORE]
        functions[marks[double]] = _SET[TWO_MORE]
        state = np.concatenate((np.zeros(1, np.uint8), scan(functions)[:-1]))
        inside = (kind == LETTER) & ~first
        begins[inside & ((state == ONE_MORE) | (state == TWO_MORE))] = False
        begins[inside & (state == ENDED)] = True
    return np.flatnonzero(begins)


class KnownPieces:
    """Token ids of the pieces of text met so far, by the pieces' hashes.

    A subclass says how new pieces are encoded. ``start`` has hashes, numbers of ids
    and ids of pieces that are always known.
    """

    def __init__(self, start: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
        self.start = start or (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
        self._forget()

    def encode_new(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``data[begin:end]``, shortest pieces first, and how many each has."""
        raise NotImplementedError

    def _forget(self) -> None:
        """Know no pieces but those of the start."""
        self.hashes, self.begins = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._remember(*self.start)

    def _remember(self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        begins = np.cumsum(lengths) - lengths + len(self.ids)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.begins, self.lengths = np.insert(self.begins, at, begins[order]), np.insert(self.lengths, at, lengths[order])
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def encode_pieces(self, data: np.ndarray, begins: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that are cut at ``begins``, and where each text's ids begin (with the end).

        Equal pieces are encoded once.
        """
        if len(self.hashes) > REMEMBERED:
            self._forget()
        ends = np.append(begins[1:], len(data))
        hashes, sample, which = np.unique(slice_hashes(data, begins, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        new = np.flatnonzero(self.hashes[place] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            new = new[np.argsort((ends - begins)[sample[new]], kind="stable")]
            ids, lengths = self.encode_new(data, begins[sample[new]], ends[sample[new]])
            self._remember(hashes[new], lengths, ids)
        at = np.searchsorted(self.hashes, hashes)
        sizes = self.lengths[at][which]
        total = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.begins[at][which] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begins, offsets)]


class Vocabulary(KnownPieces):
    """Token bytes and merge ranks; a token's rank is its id."""

    def __init__(self, ranks_file: bytes) -> None:
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.none = max(self.tokens) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        # Every way to put a token together from two others, as left << 32 | right.
        joins = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.joins = np.array(sorted(joins))
        self.joined = np.array([joins[j] for j in self.joins.tolist()])
        data = np.frombuffer(b"".join(ranks), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, ranks), np.int64, len(ranks)))
        # A token is a piece that needs no merging.
        super().__init__((slice_hashes(data, np.concatenate(([0], ends[:-1])), ends), np.ones(len(ranks), np.int64),
                          np.array(list(ranks.values()), np.uint32)))

    def encode_new(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short = int(np.searchsorted(ends - begins, LONG_PIECE, "right"))
        merged, lengths = self.merge(data, begins[:short], ends[:short])
        rest = [self.merge_long(data[a:b].tobytes()) for a, b in zip(begins[short:].tolist(), ends[short:].tolist())]
        return np.concatenate([merged, *rest]), np.concatenate((lengths, np.array([len(ids) for ids in rest], np.int64)))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours form, or ``none``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.joins, pairs), len(self.joins) - 1)
        return np.where(self.joins[at] == pairs, self.joined[at], self.none)

    def merge(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces ``data[begin:end]`` and how many each has.

        In each round every piece joins its leftmost pair of lowest rank, as
        merging one piece alone would; finished pieces leave.
        """
        sizes = ends - begins
        starts = np.cumsum(sizes) - sizes
        ids = self.byte_ids[data[np.repeat(begins - starts, sizes) + np.arange(sizes.sum())]]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        cost = np.full(len(ids), self.none)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        cost[inner] = self.join(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            lowest = np.repeat(np.minimum.reduceat(cost, starts), np.diff(np.append(starts, len(ids))))
            ended = lowest == self.none
            done.append((piece[ended], ids[ended]))
            at = np.flatnonzero((cost == lowest) & ~ended)
            at = at[np.concatenate(([True], piece[at[1:]] != piece[at[:-1]]))] if len(at) else at
            ids[at] = lowest[at]
            kept = ~ended
            kept[at + 1] = False
            place = np.cumsum(kept) - 1
            at = place[at]
            ids, piece, cost = ids[kept], piece[kept], cost[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                same = (piece[left] == piece[right]) & (left < right)
                cost[left] = np.where(same, self.join(ids[left], ids[right]), self.none)
        piece, ids = (np.concatenate(x) for x in zip(*done)) if done else (piece, ids)
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(sizes))

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long piece, its pairs kept in a heap so that the time stays near its length."""
        n = len(piece)
        end, back = list(range(1, n + 1)), list(range(-1, n))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n:
                stop = end[end[i]]
                rank = self.ranks.get(piece[i:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, stop))

        for i in range(n):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle and middle < n and end[middle] == stop:  # still two neighbours
                end[middle], end[i] = 0, stop
                if stop < n:
                    back[stop] = i
                offer(back[i])
                offer(i)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return ids


@lru_cache(2)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def encode_slice(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a slice, and where each text's ids begin (with the end)."""
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts_at = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.searchsorted(starts_at, offsets[:-1][np.diff(offsets) > 0])
    begins = starts_at[piece_starts(points, rows)]
    return vocabulary.encode_pieces(data, begins, offsets)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values that are stretches of one byte array."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _map_column(df: DataFrame, column: str, to: str, function) -> DataFrame:
    """Add a binary column ``to`` made from ``column``, slice by slice."""
    kept = [c for c in df.columns if c != to]
    source = df.select(*kept, F.col(column).alias("__in"))
    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in source.schema][:-1]
                       + [f"`{to}` binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(len(kept)), SLICE_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))] + [_binary(*function(data, offsets))], [*kept, to])

    return source.mapInArrow(run, schema)


def _load(spark, ranks: str | None):
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, text: str = "text", to: str = "tokens", ranks: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``ranks`` is a file of token bytes and ranks on the driver's machine, by
    default ``RANKS_FILE`` in the folder that TOKENIZER_DIR names. Null and
    empty texts have no ids. Text that looks like a special token is ordinary
    text. All rows and columns stay; only a column named ``to`` is replaced.
    """
    shared = _load(docs.sparkSession, ranks)

    def ids_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, rows = encode_slice(_vocabulary(shared.value), data, offsets)
        return ids.astype("<u4").view(np.uint8), rows * 4

    return _map_column(docs, text, to, ids_of)


def decode(docs: DataFrame, tokens: str = "tokens", to: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add the bytes that each row's token ids stand for; without ids they are empty."""
    shared = _load(docs.sparkSession, ranks)

    def bytes_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces = list(map(_vocabulary(shared.value).tokens.__getitem__, data.view("<u4").tolist()))
        ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))))
        return np.frombuffer(b"".join(pieces), np.uint8), ends[offsets // 4]

    return _map_column(docs, tokens, to, bytes_of)
