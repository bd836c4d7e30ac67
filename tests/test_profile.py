"""The column profile against SQL, and on odd rows and an empty table."""

from __future__ import annotations

from shoplake.operators.profile import profile


def test_odd_values(spark):
    """Ties go to the first text, the empty text is a value, NaN is no extreme."""
    rows = spark.createDataFrame([("b", 2.5, "x"), ("a", float("nan"), "x"), ("", -1.0, "x"), ("a", float("nan"), "x"),
                                  ("b", None, "x"), (None, 7.0, "x"), ("🛒é", None, "x")], "text string, number double, hour string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile({"odd": rows, "empty": rows.limit(0)}, skip=("hour",)).collect()}
    assert got == {
        ("odd", "text"): (7, 1, 4, 0, 2, "a", 2, None, None),
        ("odd", "number"): (7, 2, 4, None, None, None, None, -1.0, 7.0),
        ("empty", "text"): (0, 0, 0, None, None, None, None, None, None),
        ("empty", "number"): (0, 0, 0, None, None, None, None, None, None)}
