"""Language of texts from a small convolutional network over their bytes.

A text is cut into windows of fixed length. Filters of several widths run over a
window's bytes, each keeps its strongest response, and a softmax layer turns the
responses into language probabilities. A text's probabilities are the means over
its windows. Training and prediction are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import balanced_sample
from shoplake.llm.words import LOWER, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
VECTOR = 8
#: Windows that go through the filters at a time.
BATCH = 128

UNDETERMINED = "und"


@dataclass
class Network:
    labels: list[str]
    bytes: np.ndarray  # (256, VECTOR)
    filters: np.ndarray  # (widest, VECTOR, all filters), zero beyond a filter's width
    bias: np.ndarray
    out: np.ndarray  # (all filters, labels)
    out_bias: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, targets: np.ndarray, labels: list[str], steps: int = 1500, seed: int = 1) -> Network:
    """Fit the network to windows (rows of ``WINDOW`` bytes) and label numbers with Adam."""
    random, widest, every = np.random.RandomState(seed), max(WIDTHS), FILTERS * len(WIDTHS)
    within = np.arange(widest)[:, None] < np.repeat(WIDTHS, FILTERS)
    weights = [
        random.normal(0, 1, (256, VECTOR)), random.normal(0, 0.3, (widest, VECTOR, every)) * within[:, None, :],
        np.zeros(every), random.normal(0, 0.3, (every, len(labels))), np.zeros(len(labels))]
    weights = [w.astype(np.float32) for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places = WINDOW - widest + 1
    for step in range(1, steps + 1):
        rate = 0.01 * (1 - step / (steps + 1))
        pick = random.randint(0, len(windows), 64)
        data, target = windows[pick], targets[pick]
        table, filters, bias, out, out_bias = weights
        vectors = table[data]
        seen = np.concatenate([vectors[:, j:j + places] for j in range(widest)], axis=2)
        response = seen.reshape(-1, widest * VECTOR) @ filters.reshape(-1, every)
        response = response.reshape(len(pick), places, every)
        at = response.argmax(axis=1)
        best = np.take_along_axis(response, at[:, None], 1)[:, 0] + bias
        active = np.maximum(best, 0)
        error = _softmax(active @ out + out_bias)
        error[np.arange(len(pick)), target] -= 1
        error /= len(pick)
        back = (error @ out.T) * (best > 0)
        # Only the place of the strongest response passes a gradient on.
        used = data[np.arange(len(pick))[:, None, None], at[:, :, None] + np.arange(widest)]
        by_filter = np.einsum("nf,nfjv->jvf", back, table[used]) * within[:, None, :]
        by_byte = np.zeros_like(table)
        np.add.at(by_byte, used, np.einsum("nf,jvf->nfjv", back, filters))
        for w, m, v, g in zip(weights, first, second, (by_byte, by_filter, back.sum(0), active.T @ error, error.sum(0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return Network(labels, *weights)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, the row of each, its bytes of text) for all texts of a slice; the last one is padded."""
    counts = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < offsets[row + 1][:, None]
    windows = np.where(inside, LOWER[data[np.minimum(at, max(0, len(data) - 1))]] if len(data) else 32, 32)
    return windows.astype(np.uint8), row, inside.sum(axis=1)


class Predictor:
    """A trained network with its filters spelt out as one table per byte position."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.tables = [np.ascontiguousarray(network.bytes @ f) for f in network.filters]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        places, found = WINDOW - len(self.tables) + 1, []
        for low in range(0, len(windows), BATCH):
            part = windows[low:low + BATCH]
            total = self.tables[0][part[:, :places]]
            for j in range(1, len(self.tables)):
                first = FILTERS * sum(w <= j for w in WIDTHS)  # narrower filters have ended
                total[:, :, first:] += self.tables[j][:, first:][part[:, j:j + places]]
            found.append(total.max(axis=1))
        active = np.maximum(np.concatenate(found) + self.network.bias, 0)
        return _softmax(active @ self.network.out + self.network.out_bias)


def train_identifier(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 3000) -> Network | None:
    """Fit a network to one window from each of about ``per_language`` labelled rows of each language.

    Rows without text or language are left out. Without any labelled text there is no network.
    """
    sample = balanced_sample(docs.where(F.col(text).rlike(r"\p{L}")), lang, per_language)
    start = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - WINDOW)).cast("int") + 1
    rows = sample.select(F.col(lang).alias("lang"), F.substring(F.col(text), start, F.lit(WINDOW)).alias("text")).toArrow()
    labels = sorted(set(rows["lang"].to_pylist()))
    if not labels:
        return None
    kept, numbers, codes = [], [], np.array([labels.index(x) for x in rows["lang"].to_pylist()])
    for first, data, offsets in text_slices(rows["text"]):
        windows, row, size = cut_windows(data, offsets)
        kept.append(windows[size > WINDOW // 8])
        numbers.append(codes[first + row[size > WINDOW // 8]])
    kept, numbers = np.concatenate(kept), np.concatenate(numbers)
    return train(kept, numbers, labels) if len(kept) else None


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language over the whole text.

    All rows and columns stay; columns of these two names are replaced. A text
    that is null or has no letter, and any text where there is no network, is
    ``und`` with score 0.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(network is not None)
    source = docs.select(*kept, F.when(has_letter, F.col(text)).alias("__in"))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = Predictor(network) if network else None
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(len(kept))):
                names = np.full(len(offsets) - 1, UNDETERMINED, object)
                scores = np.zeros(len(names))
                if len(data):
                    windows, row, size = cut_windows(data, offsets)
                    weighted = predict(windows) * size[:, None]
                    full = np.flatnonzero(np.diff(offsets))
                    means = np.add.reduceat(weighted, np.searchsorted(row, full)) / np.diff(offsets)[full][:, None]
                    names[full] = np.array(network.labels, object)[means.argmax(axis=1)]
                    scores[full] = np.minimum(means.max(axis=1), 1)
                part = batch.slice(first, len(names))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))] + [pa.array(names, pa.string()), pa.array(scores)],
                    [*kept, "lang_pred", "score"])

    return source.mapInArrow(run, f"{schema}, lang_pred string, score double")
