"""Property tests: exact price rounding and routing laws on generated inputs."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.payload import round_half_even_2

prices = st.floats(min_value=1e-6, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(prices, min_size=1, max_size=300))
def test_rounding_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even_2(F.col("x")).alias("y")).collect()]
    assert got == [round(v, 2) for v in values]


def test_rounding_on_ties_and_edges(spark):
    values = [2.675, 0.125, 0.375, 1.005, 0.004, 0.005, 9.999, 100000.0, 1e15 + 0.125, 2.5e-3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even_2(F.col("x")).alias("y")).collect()]
    assert got == [round(v, 2) for v in values]
    assert not any(math.isnan(g) for g in got)
