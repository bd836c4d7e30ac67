"""The live order table against SQL, over restarts and shipments that come first."""

from __future__ import annotations

import os

from support import assert_same, duck

from shoplake.plans import streams
from shoplake.streaming import orders
from shoplake.streaming.orders_sql import ORDER_STATUS_SQL

HOUR = "year string, month string, day string, hour string"
PLACED = f"order_id string, quantity int, price double, timestamp string, {HOUR}"
SHIPPED = f"order_id string, tracking_number string, timestamp string, {HOUR}"


def test_equals_sql(spark, sf_dir):
    assert_same(streams.stream_order_status(spark, sf_dir), *duck(sf_dir, ORDER_STATUS_SQL))


def test_restarts_and_early_shipments(spark, scratch):
    """Made-up orders: the shipment lands first, copies land in later hours and runs."""
    root = os.path.join(scratch, "order-status")
    early, late = ("2026", "03", "04", "09"), ("2026", "03", "05", "10")

    def land(placed: list, shipped: list) -> dict:
        for name, rows, schema in (("placed", placed, PLACED), ("shipped", shipped, SHIPPED)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}")
        return run()

    def run() -> dict:
        streams_of = [spark.readStream.schema(schema).parquet(f"{root}/{name}")
                      for name, schema in (("placed", PLACED), ("shipped", SHIPPED))]
        query = orders.start_order_status(*streams_of, f"{root}/status", f"{root}/checkpoint", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        return {r[0]: (r.lines, r.amount, str(r.placed_at), r.shipments, str(r.shipped_at), r.tracking_numbers)
                for r in orders.order_status(spark, f"{root}/status").collect()}

    sent = ("o-1", "T2", "2026-03-04T10:00:00+02:00")
    assert land([], [(*sent, *early), ("o-9", "T9", None, *early)]) == {}
    line = ("o-1", 2, 1.5, "2026-03-04T07:00:00")
    first = land([(*line, *early), ("", 1, 1.0, None, *early), (None, 1, 1.0, None, *early), ("o-2", None, 4.0, "soon", *early)],
                 [(*sent, *late)])
    assert first == {"o-1": (1, 3.0, "2026-03-04 07:00:00", 1, "2026-03-04 08:00:00", ["T2"]),
                     "o-2": (1, None, "None", 0, "None", [])}
    assert land([(*line, *late)], [(*sent, *late)]) == first == run()
    last = land([("o-1", 1, 1.0, "2026-03-04T06:00:00Z", *late)], [("o-1", "T1", None, *late)])
    assert last["o-1"] == (2, 4.0, "2026-03-04 06:00:00", 2, "2026-03-04 08:00:00", ["T1", "T2"])
