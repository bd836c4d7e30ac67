"""Rejected events checked again under wider contracts and published once."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shoplake.operators import contracts as C
from shoplake.sources.tables import EVENT_TOPICS, read_messages

SEEN = dt.datetime(2026, 3, 4, 12)


def view(**changes) -> str:
    """A made-up page view."""
    return json.dumps({"session_id": "s-1", "customer_id": "c-1", "product_id": "p-1", "page_url": "/products/p-1",
                       "device_type": "tablet"} | changes)


def saved(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@pytest.fixture(scope="module")
def rejects(spark, scratch):
    """Made-up page views: accepted, of a new device, of a new device with another fault, and unreadable."""
    values = [view(), view(device_type="watch"), view(device_type=" watch"), view(device_type="watch", page_url=None), "{", None]
    messages = spark.createDataFrame([("page.views", 0, i, SEEN, v) for i, v in enumerate(values)],
                                     "topic string, partition int, offset long, broker_ts timestamp, value string")
    return saved(C.rejected_messages(messages), os.path.join(scratch, "view-rejects"))


def test_only_added_values_pass(rejects):
    got = {r["offset"]: r for r in C.recheck_rejects(rejects, {"device_type": ("watch",)}).collect()}
    assert {o: (r["earlier_errors"], r["errors"], r["destination"]) for o, r in got.items()} == {
        1: (["device_type"], [], "page.views"),
        2: (["device_type"], ["device_type"], "orders.dlq"),
        3: (["device_type", "page_url"], ["page_url"], "orders.dlq"),
        4: (["value"], ["value"], "orders.dlq"),
        5: (["value"], ["value"], "orders.dlq")}
    assert json.loads(got[1]["message"])["device_type"] == "watch"
    assert all(r["message"] is None for o, r in got.items() if o != 1)


def test_nothing_passes_without_added_values(spark, small_dir, scratch):
    messages = read_messages(spark, small_dir, EVENT_TOPICS)
    rejects = saved(C.rejected_messages(messages), os.path.join(scratch, "all-rejects"))
    again = saved(C.recheck_rejects(rejects, {}), os.path.join(scratch, "all-checked"))
    assert again.where("message IS NOT NULL OR errors != earlier_errors").isEmpty()
    assert again.count() == C.dead_letters(messages).count() > 0
