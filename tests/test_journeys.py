"""Orders followed to their page views and shipments, on small made-up rows."""

from __future__ import annotations

from shoplake.operators import journeys

LANDED = ("2026", "03", "04", "10")
ORDER = ("order_id string, customer_id string, price double, quantity int, timestamp string, "
         "year string, month string, day string, hour string")
VIEW = "customer_id string, device_type string, timestamp string, year string, month string, day string, hour string"


def test_fulfilment_counts_orders_once_and_ranks_waits(spark):
    orders = [(f"o{i}", "c", 1.0, 1, "2026-03-04T10:00:00", *LANDED) for i in range(1, 13)]
    orders += [orders[0], ("o1", "c", 1.0, 1, "2026-03-05T10:00:00", *LANDED),
               (None, "c", 1.0, 1, "2026-03-04T10:00:00", *LANDED), ("x", "c", 1.0, 1, "no time", *LANDED)]
    # Orders 1 to 10 wait as many hours; the eleventh was sent at an unknown time.
    sent = [(f"o{i}", f"2026-03-04T{10 + i}:00:00Z") for i in range(1, 11)]
    sent += [sent[0], ("o1", "2026-03-09T00:00:00"), ("o11", None), ("unknown", "2026-03-04T11:00:00")]
    found = journeys.order_fulfilment(spark.createDataFrame(orders, ORDER),
                                      spark.createDataFrame(sent, "order_id string, timestamp string"))
    rows = {str(r.order_date): tuple(r)[1:] for r in found.collect()}
    assert rows == {"2026-03-04": (12, 11, 1, 5.5, 9.0), "None": (1, 0, 1, None, None)}


def test_lines_are_credited_to_the_last_view_before(spark):
    views = [("a", "mobile", "2026-03-01T23:10:00"), ("a", "desktop", "2026-03-04T10:30:00"),
             ("a", "tablet", "2026-03-04T10:30:00"), ("a", None, "2026-03-04T10:30:00"),
             ("a", None, "2026-03-04T12:00:00"), ("b", "tablet", "2026-03-04T11:00:00"), (None, "mobile", "2026-03-01")]
    lines = [("1", "a", 1.0, 1, "2026-03-04T10:29:59"),   # days after the mobile view
             ("2", "a", 2.0, 1, "2026-03-04T10:30:00"),   # at the time of three views
             ("3", "a", 4.0, 2, "2026-03-04T15:00:00"),   # after a view without a device
             ("4", "b", 8.0, 1, "2026-03-04T10:59:00"),   # before the first view
             ("5", "b", 16.0, 1, "2026-03-04T13:00:00+02:00"),
             ("6", None, 32.0, 1, "2026-03-04T13:00:00"), ("7", "b", None, 1, "?")]
    orders = spark.createDataFrame([(*r, *LANDED) for r in lines] + [(*lines[0], "2026", "03", "05", "00")], ORDER)
    found = journeys.sales_by_device(orders, spark.createDataFrame([(*r, *LANDED) for r in views], VIEW))
    assert {r.device_type: tuple(r)[1:] for r in found.collect()} == {
        "mobile": (1, 1, 1.0), "desktop": (1, 1, 2.0), "tablet": (1, 1, 16.0), None: (4, 2, 48.0)}
