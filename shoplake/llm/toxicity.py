"""Toxic documents, found by a classifier that learns from the votes of many weak signs.

Each sign is a word, the beginning of words or a pair of words that labelled examples suggest.
A single sign is unreliable. A generative model of the votes estimates how
accurate each is and which of them repeat one another, and turns the votes on a
document into a probability. A linear classifier is trained on these
probabilities, not on the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.near_duplicates import shingle_sets
from shoplake.llm.sampling import balanced_sample
from shoplake.llm.storage import saved
from shoplake.llm.words import ALPHANUMERIC, LOWER, mix, slice_hashes, text_slices

#: Bytes of a word's beginning that can be a sign; whole words and pairs of words are signs too.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Kinds of signs that are no beginnings.
WORD, PAIR = 0, -1
#: Size of the model: voters of most evidence, once words and their beginnings are merged.
MOST_SIGNS = 1000
#: How often a sign must be right, and in how many toxic examples it must be.
LEAST_PRECISION, LEAST_EXAMPLES = 0.95, 3


@dataclass
class Classifier:
    signs: list[str]  # a trailing * marks the beginning of words, a space a pair
    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _signs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(kind, starts, ends, hashes) of all possible signs in a slice of lower-cased texts.

    The kind is ``WORD``, ``PAIR`` or the number of bytes of a beginning.
    """
    inside = ALPHANUMERIC[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate(([False], inside[:-1])), np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    lengths = ends - starts
    words = slice_hashes(data, starts, ends)
    yield WORD, starts, ends, mix(words ^ np.uint64(1))
    near = np.flatnonzero(np.diff(_rows_of(starts, offsets)) == 0)
    yield PAIR, starts[near], ends[near + 1], _pair(words[near], words[near + 1])
    for size in BEGINNINGS:
        at = starts[lengths > size]
        at = at[(data[at + size] & 0xC0) != 0x80]  # not within a character
        yield size, at, at + size, slice_hashes(data, at, at + size)


def _rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, starts, "right") - 1


def _name(sign: bytes, kind: int) -> str:
    """A sign as text, whatever stood between the words of a pair."""
    words = np.frombuffer(sign, np.uint8)
    plain = np.where(ALPHANUMERIC[words], words, 32).astype(np.uint8).tobytes().split()
    return b" ".join(plain).decode("utf-8", "replace") + "*" * (kind > 0)


def find_signs(examples: DataFrame) -> list[str]:
    """Words, beginnings and pairs of words that mark toxic ``examples`` (``text``, ``toxic``), best first.

    A sign needs more evidence (a log-likelihood ratio) the more candidates there are, so
    that about one would pass by chance at any size of the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for first, data, offsets in text_slices(batch.column(0)):
                for _, starts, _, hashes in _signs(LOWER[data], offsets):
                    rows = _rows_of(starts, offsets)
                    order = np.lexsort((rows, hashes))
                    h, r = hashes[order], rows[order]
                    new = np.ones(len(h), bool)
                    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                    h, marked = h[new], toxic[first + r[new]]
                    if len(h):
                        at = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(h[at].view(np.int64)), pa.array(np.add.reduceat(marked.astype(np.int64), at)),
                             pa.array(np.add.reduceat((~marked).astype(np.int64), at))], ["hash", "bad", "good"])

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return []
    share = bad / (bad + good)
    found = saved(examples.select("text", "toxic").mapInArrow(count, "hash bigint, bad bigint, good bigint")
                  .groupBy("hash").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                  .where(F.col("bad") >= LEAST_EXAMPLES), "toxic-signs")
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    seen = F.col("bad") + F.col("good")
    evidence = 2 * (term(F.col("bad"), seen * share) + term(F.col("good"), seen * (1 - share)))
    precise = F.col("bad") / bad >= LEAST_PRECISION / (1 - LEAST_PRECISION) * F.col("good") / good
    least = float(2 * np.log(max(2, found.count())))
    strong = {r["hash"]: r["evidence"] for r in
              found.select("hash", evidence.alias("evidence")).where(precise & (F.col("evidence") >= least)).collect()}
    wanted = np.sort(np.array(list(strong), np.int64).view(np.uint64))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                data = LOWER[data]
                for kind, starts, ends, hashes in _signs(data, offsets):
                    hit, at = np.unique(hashes, return_index=True)
                    known = np.isin(hit, wanted)
                    names = [_name(data[starts[i]:ends[i]].tobytes(), kind) for i in at[known].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hit[known].view(np.int64)), pa.array(names, pa.string())], ["hash", "sign"])

    names = (examples.where("toxic = 1").select("text").mapInArrow(name, "hash bigint, sign string")
             .groupBy("hash").agg(F.min("sign").alias("sign")).collect()) if strong else []
    best = sorted((-strong[r["hash"]], " " in r["sign"], r["sign"]) for r in names)
    # A word and its beginnings say the same, and so does a pair with that word; the surest of them speaks for all.
    signs: list[str] = []
    stems, beginnings = set(), set()
    for _, _, sign in best:
        parts = [word.removesuffix("*") for word in sign.split(" ")]
        if any(p in beginnings or any(p[:n] in stems for n in range(1, len(p) + 1)) for p in parts):
            continue
        signs.append(sign)
        if len(parts) == 1:
            stems.add(parts[0])
            beginnings.update(parts[0][:n] for n in range(1, len(parts[0]) + 1))
    return signs[:MOST_SIGNS]


def sign_hashes(signs: list[str]) -> np.ndarray:
    """The hashes under which ``_signs`` reports these signs."""
    result = []
    for sign in signs:
        words = [np.frombuffer(w.encode(), np.uint8) for w in sign.removesuffix("*").split(" ")]
        values = [slice_hashes(w, np.array([0]), np.array([len(w)])) for w in words]
        result.append(_pair(*values) if len(values) == 2 else values[0] if sign.endswith("*") else mix(values[0] ^ np.uint64(1)))
    return np.concatenate(result) if result else np.zeros(0, np.uint64)


class Votes:
    """Which signs occur in which texts."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.possible = np.zeros(1 << 16, bool)  # settles nearly all words with one look
        self.possible[hashes & np.uint64(0xFFFF)] = True

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, sign) pairs of a slice of texts."""
        rows, signs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(self.sorted) and len(data):
            for _, starts, _, hashes in _signs(LOWER[data], offsets):
                maybe = np.flatnonzero(self.possible[hashes & np.uint64(0xFFFF)])
                at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
                hit = self.sorted[at] == hashes[maybe]
                rows.append(_rows_of(starts[maybe[hit]], offsets))
                signs.append(self.order[at[hit]])
        pairs = np.unique(np.concatenate(rows) * max(1, len(self.sorted)) + np.concatenate(signs))
        return pairs // max(1, len(self.sorted)), pairs % max(1, len(self.sorted))


def label_model(votes: np.ndarray, share: float, rounds: int = 30) -> np.ndarray:
    """Probability that each row of a 0/1 vote matrix is toxic, without looking at labels.

    A sign that is absent abstains; only silence of all signs counts as a vote
    of its own. Expectation maximisation estimates how often each votes on
    toxic and on other rows. Voters that agree more than the classes explain
    are correlated; each counts the less the more others repeat it.
    """
    votes = np.hstack([votes, ~votes.any(axis=1, keepdims=True)]).astype(np.float64)
    chance = np.where(votes[:, -1] == 0, 0.9, share / 10)
    prior = np.log(share / (1 - share))
    for _ in range(rounds):
        hit = (votes.T @ chance + 0.1) / (chance.sum() + 1)
        miss = (votes.T @ (1 - chance) + 0.1) / ((1 - chance).sum() + 1)
        chance = 1 / (1 + np.exp(-np.clip(prior + votes @ np.log(hit / miss), -30, 30)))
    rest = votes - np.outer(chance, hit) - np.outer(1 - chance, miss)
    spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
    correlation = np.maximum((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0)
    weight = 1 / np.maximum(1, (correlation ** 2).sum(axis=1))
    return 1 / (1 + np.exp(-np.clip(prior + votes @ (weight * np.log(hit / miss)), -30, 30)))


def fit_linear(votes: np.ndarray, chance: np.ndarray, rounds: int = 12, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method; ``ridge`` keeps weights finite."""
    data = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64)
    weights, penalty = np.zeros(data.shape[1]), ridge * np.eye(data.shape[1])
    for _ in range(rounds):
        expected = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (expected - chance) + penalty @ weights
        curve = (data * (expected * (1 - expected))[:, None]).T @ data + penalty
        weights -= np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def one_of_copies(examples: DataFrame, words: int = 5, turns: int = 8) -> DataFrame:
    """One text of each group of near copies, so that the words of a much copied text don't look like common signs.

    In each turn one text stays of those that share their least run of words, under another order of all runs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in shingle_sets(batch.column(0), words):
                part = batch.slice(first, len(rows) - 1)
                least = np.zeros((len(part), turns), np.uint64)
                full = np.flatnonzero(np.diff(rows))
                for turn in range(turns if len(full) else 0):
                    least[full, turn] = np.minimum.reduceat(mix(hashes + np.uint64(turn)), rows[full])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, turns), pa.int32()),
                                                 pa.array(least.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["text", "toxic", "least"])

    left = examples.mapInArrow(run, "text string, toxic int, least array<bigint>")
    for turn in range(turns):
        left = left.groupBy("toxic", F.col("least")[turn]).agg(F.min(F.struct("text", "least")).alias("one")).select(
            "toxic", "one.*")
    return left.select("text", "toxic")


def train_classifier(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text",
                     toxic: str = "toxic", per_label: int = 10_000) -> Classifier:
    """Learn from the texts of about ``per_label`` toxic and as many other labels (``toxic`` 1 or 0).

    The labels only choose the signs and tell how common toxic texts are.
    Labels that are null or have no text are left out. Where no sign is sure
    enough, the classifier finds nothing toxic.
    """
    chosen = balanced_sample(labels.select(F.col(row_id).alias("id"), F.col(toxic).cast("int").alias("toxic")),
                             "toxic", per_label)
    # Sampling first bounds the labels, so the documents need no shuffle to meet them.
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    sample = saved(one_of_copies(rows.select("text", "toxic").dropna()), "toxic-examples")
    signs = find_signs(sample)
    if not signs:
        return Classifier([], np.zeros(0, np.uint64), np.zeros(0), -10.0)
    hashes = sign_hashes(signs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Votes(hashes)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                row, sign = count(data, offsets)
                ends = np.searchsorted(row, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(sign.astype(np.int32)))], ["signs"])

    cast = sample.select("text").mapInArrow(run, "signs array<int>").toArrow()["signs"].combine_chunks()
    votes = np.zeros((len(cast), len(signs)), np.float32)
    votes[np.repeat(np.arange(len(cast)), cast.value_lengths()), cast.flatten()] = 1
    chance = label_model(votes, sample.agg(F.avg("toxic")).first()[0])
    return Classifier(signs, hashes, *fit_linear(votes, chance))


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, for how likely each whole text is toxic.

    All rows and columns stay; a column ``score`` is replaced. Null and empty
    texts have no signs and get the score of a text without any.
    """
    kept = [c for c in docs.columns if c != "score"]
    source = docs.select(*kept, F.col(text).alias("__in"))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Votes(classifier.hashes)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(len(kept))):
                row, sign = count(data, offsets)
                total = classifier.bias + np.bincount(row, classifier.weights[sign] if len(sign) else None,
                                                      len(offsets) - 1)
                part = batch.slice(first, len(total))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*kept, "score"])

    return source.mapInArrow(run, f"{schema}, score double")
