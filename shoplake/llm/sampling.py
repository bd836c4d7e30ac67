"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame


def balanced_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer; null labels are left out."""
    counts = rows.where(rows[label].isNotNull()).groupBy(label).count().collect()
    return rows.sampleBy(label, {r[label]: min(1.0, per_label / r["count"]) for r in counts}, seed)
