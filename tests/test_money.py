"""Every price counts in sums and means, however large, small or odd."""

from __future__ import annotations

import math

import pytest

from shoplake.functions.money import money_mean, money_sum


@pytest.mark.parametrize("rows, revenue, mean", [
    ([(2e17, 1), (10.0, 1)], 2e17 + 10, 1e17 + 5),
    ([(4e-7, 100)], 4e-5, 4e-7),
    ([(0.1, 1)] * 10, 1.0, 0.1),
    ([(5.0, None), (None, 3)], None, 5.0),
    ([(float("nan"), 1), (1.0, 1)], math.nan, math.nan),
])
def test_sums_and_means(spark, rows, revenue, mean):
    found = spark.createDataFrame(rows, "price double, quantity int").agg(
        money_sum("price", "quantity"), money_mean("price")).first()
    for got, want in zip(found, (revenue, mean)):
        assert got == want or (want is not None and (
            math.isnan(want) and math.isnan(got) or got == pytest.approx(want, rel=1e-12)))
