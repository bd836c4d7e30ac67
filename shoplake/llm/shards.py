"""Cut a corpus into shards of nearly equal bytes by a histogram sort.

A sort by sampling guesses where to cut. Here the cuts are found by exact
counting: bytes are summed per range of the sort key, only the ranges that hold
a wanted cut are looked at more closely, and once every cut is close enough the
rows are exchanged a single time. The sort key puts equal texts side by side,
which helps compression, and still lets a cut fall between copies, so a text
that makes up a third of the corpus does not swell one shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import saved

KEY_BITS = 63

#: Each look at a range divides it into so many parts (as a power of two).
FIRST_BITS, MORE_BITS = 12, 8


@dataclass
class Cut:
    """A boundary: keys from ``key`` up lie behind it; all before it is counted exactly."""

    key: int
    size: int
    rows: int


def sort_key(text: Column, row_id: Column) -> Column:
    """63 bits: a hash of the text, then a hash of the row's id to tell copies apart."""
    return F.shiftleft(F.hash(text).bitwiseAND(0x7FFFFFFF).cast("long"), 32).bitwiseOR(
        F.hash(row_id, text).cast("long").bitwiseAND(0xFFFFFFFF))


def find_cuts(keys: DataFrame, pieces: int, tolerance: float) -> tuple[list[Cut], int, int]:
    """Cuts that divide ``keys`` (``key``, ``size``) into ``pieces`` of nearly equal size.

    A cut is refined until the range it lies in holds at most ``tolerance`` of
    a piece, or a single key. Returns the cuts, the total size and the rows.
    Only sums per range come to the driver: at most 2**FIRST_BITS at first and
    2**MORE_BITS for each open cut after that.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    size, rows = int(total[0]), int(total[1])
    targets = [size * i // pieces for i in range(1, pieces)]
    cuts: list[Cut] = []
    # Open ranges: prefix of the key -> (targets in it, size before it, rows before it).
    opened, depth = {0: (targets, 0, 0)}, 0
    while opened:
        deeper = min(KEY_BITS, depth + (FIRST_BITS if depth == 0 else MORE_BITS))
        held = keys if depth == 0 else keys.where(
            F.shiftright("key", KEY_BITS - depth).isin(list(opened)))
        parts = (held.groupBy(F.shiftright("key", KEY_BITS - deeper).alias("part"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
        inside: dict[int, list] = {}
        for p in sorted(parts, key=lambda p: p.part):
            inside.setdefault(p.part >> (deeper - depth), []).append(p)
        following = {}
        for prefix, (wanted, size_before, rows_before) in opened.items():
            for p in inside.get(prefix, []):
                here = [t for t in wanted if size_before <= t < size_before + p.size]
                if here and deeper < KEY_BITS and p.size > tolerance * size / pieces:
                    following[p.part] = (here, size_before, rows_before)
                else:  # cut at the nearer end of the range
                    low, high = (Cut((p.part + side) << (KEY_BITS - deeper), size_before + side * p.size,
                                     rows_before + side * p.rows) for side in (0, 1))
                    cuts += [low if 2 * (t - size_before) <= p.size else high for t in here]
                size_before, rows_before = size_before + p.size, rows_before + p.rows
        opened, depth = following, deeper
    return sorted(cuts, key=lambda c: c.key), size, rows


def _at_or_below(bounds: list[int], key: Column) -> Column:
    """How many of the sorted ``bounds`` are not above ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    array = F.array(*[F.lit(b) for b in bounds])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when((at + step <= len(bounds)) & (F.get(array, at + step - 1) <= key), at + step)
        .otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id",
                   overhead: int = 16, tolerance: float = 0.01, piece_bytes: int = 1 << 28) -> DataFrame:
    """Give every row a shard from 0 and a gapless place in it from 0.

    A row's size is its text's UTF-8 bytes plus ``overhead``; a null text has
    none. Returns the columns of ``docs`` with ``size``, ``shard`` and ``slot``
    in place of any so named. Shards differ from equal sizes by ``tolerance``
    at most, except where one row, or rows equal in id and text, are larger
    than that. An empty table gives an empty result; with fewer rows than
    shards some shards stay empty.

    A shard may be far larger than a task can sort, so it is dealt out in
    pieces of about ``piece_bytes``. As all rows before each piece have been
    counted, rows are numbered within pieces only.
    """
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    key = sort_key(F.col(text), F.col(row_id))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    keys = saved(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(1, -(-total // (shards * piece_bytes)))
    cuts, _, _ = find_cuts(keys, shards * per_shard, tolerance)
    bounds = [c.key for c in cuts]
    # Piece i has i of the cuts at or before it; every per_shard-th cut begins a shard.
    before = [0] + [c.rows for c in cuts]
    shard_start = [before[i // per_shard * per_shard] if i // per_shard else 0 for i in range(len(before))]
    first_slot = F.array(*[F.lit(b - s).cast("long") for b, s in zip(before, shard_start)])

    dealt = docs.select(*own, size.alias("size"), key.alias("__key")).withColumn(
        "__piece", _at_or_below(bounds, F.col("__key")))
    order = F.row_number().over(Window.partitionBy("__piece").orderBy("__key", row_id))
    return dealt.select(
        *own, "size", F.floor(F.col("__piece") / per_shard).cast("int").alias("shard"),
        (F.get(first_slot, F.col("__piece")) + order - 1).cast("long").alias("slot"))


def unsigned_crc32(text: Column) -> Column:
    """CRC-32 of the UTF-8 text, 0 for null."""
    return F.crc32(F.coalesce(text, F.lit("")))
