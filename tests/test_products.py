"""Product and volume reports against SQL and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from support import assert_same, duck

from shoplake.operators import products, products_sql
from shoplake.plans import reports


def test_also_bought(spark, sf_dir):
    assert_same(reports.also_bought(spark, sf_dir), *duck(sf_dir, products_sql.ALSO_BOUGHT_SQL))


def test_also_bought_divides_large_customers(spark, sf_dir, monkeypatch):
    """With a low limit the products of most customers are dealt out to several tasks; nothing else changes."""
    monkeypatch.setattr(products, "PAIRS_PER_TASK", 500)
    assert_same(reports.also_bought(spark, sf_dir), *duck(sf_dir, products_sql.ALSO_BOUGHT_SQL))


def test_unusual_volume(spark, sf_dir):
    got = reports.unusual_volume(spark, sf_dir)
    assert_same(got, *duck(sf_dir, products_sql.UNUSUAL_VOLUME_SQL))


def test_product_conversion(spark):
    """Made-up views and orders, some without customer, time or product."""
    at = lambda hour, zone="": f"2026-03-04T{hour:02}:00:00{zone}"
    views = [("p", "a", at(9)), ("p", "a", at(15)), ("p", "b", at(12)), ("p", "c", None), ("p", "", at(1)), ("p", None, at(1)),
             ("q", "a", at(10, "+02:00")), ("r", None, at(1)), (None, "a", at(1))]
    orders = [("p", "a", at(9)), ("p", "b", at(11)), ("p", "c", at(20)), ("p", "d", at(20)), ("q", "a", at(8, "Z")), ("s", "a", "soon")]
    schema = "product_id string, customer_id string, timestamp string"
    hour = lambda text: text and text != "soon" and dt.datetime.fromisoformat(text if "+" in text or "Z" in text else text + "Z")
    want = {}
    for product in "pqrs":
        seen, bought = defaultdict(list), defaultdict(list)
        for rows, kept in ((views, seen), (orders, bought)):
            for p, customer, time in rows:
                if p == product and customer:
                    kept[customer].append(hour(time))
        converted = sum(any(v and o and o >= v for v in seen[c] for o in bought[c]) for c in set(seen) & set(bought))
        viewers = sum(map(bool, seen.values()))
        want[product] = (viewers, sum(map(bool, bought.values())), converted, converted / viewers if viewers else None)
    got = products.product_conversion(spark.createDataFrame(views, schema), spark.createDataFrame(orders, schema))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
