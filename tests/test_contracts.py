"""Event contracts: fixed cases, edge cases and a brute-force comparison.

The brute-force check re-implements the rules with Python's json module and
compares every distinct message of the stored broker log with the Spark result.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from shoplake.functions.payload import plain_decimal
from shoplake.operators import contracts as C
from shoplake.sources.tables import read_messages

AS_OF = dt.datetime(2026, 3, 4, 12, 0, 0)


def _run(spark, topic, payloads, as_of=AS_OF):
    """Made-up broker messages around the given payloads."""
    rows = [(topic, 0, i, as_of, p if isinstance(p, str) or p is None else json.dumps(p))
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                     "broker_ts timestamp, value string")
    return df


def _validate(spark, contract, payloads):
    df = _run(spark, contract.topic, payloads)
    out = C.validate_topic(df, contract).orderBy("offset").collect()
    return out


def order(**kw):
    base = {"customer_id": "cust_1", "product_id": "prod_1", "category": "electronics",
            "quantity": 1, "price": 10.0}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def ship(**kw):
    base = {"order_id": "o-77", "carrier": "UPS", "tracking_number": "1Z-TEST-0001",
            "estimated_delivery": (AS_OF + dt.timedelta(days=3)).isoformat()}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def view(**kw):
    base = {"session_id": "s-9", "customer_id": "c-3", "product_id": "p-5",
            "page_url": "/products/p-5", "device_type": "mobile"}
    base.update(kw)
    return base


@pytest.mark.parametrize("change, wrong", [
    ({}, []),
    ({"price": 0.01, "quantity": 1}, []),
    ({"price": -0.01}, ["price"]),
    ({"price": 0.0}, ["price"]),
    ({"quantity": -3}, ["quantity"]),
    ({"quantity": 1000}, ["quantity"]),
    ({"category": "Books"}, ["category"]),
    ({"category": "", "price": None}, ["category", "price"]),
])
def test_each_order_rule(spark, change, wrong):
    (row,) = _validate(spark, C.ORDER_PLACED, [order(**change)])
    assert (row.errors, row.valid) == (wrong, not wrong)


def test_valid_order_gets_defaults_and_a_rounded_price(spark):
    (row,) = _validate(spark, C.ORDER_PLACED, [order(price=41.128, quantity=7)])
    assert (row.event_type, row.price, row.quantity, row.timestamp) == ("order_placed", 41.13, 7, AS_OF)
    assert row.order_id


def test_order_edge_cases(spark):
    # Made-up payloads for the test; some are deliberately broken JSON.
    payloads = [order(quantity=100), order(quantity="2"), order(quantity=2.0),
                order(quantity=2.5), order(customer_id=5), order(price=2.675),
                order(price=0.125), order(price=0.004), order(price=100000.01),
                '{"customer_id": "c", "product_id": "p", "category": "home", "quantity": 1, "price": NaN}',
                '{"customer_id": "c", "product_id": "p", "category": "home", "quantity": 1, "price": Infinity}',
                order(order_id=None), order(category=None),
                order(category="furniture", quantity=0),
                '{"customer_id": "c", ', "[1, 2]", None, order(event_type="page_view"),
                order(timestamp="2026-03-04T10:00:00+02:00"), order(price="12.5"),
                order(extra_key="x")]
    out = _validate(spark, C.ORDER_PLACED, payloads)
    got = [(r.valid, r.errors, r.quantity, r.price) for r in out]
    assert got[0] == (True, [], 100, 10.0)
    assert got[1] == (True, [], 2, 10.0) and got[2] == (True, [], 2, 10.0)
    assert got[3][1] == ["quantity"] and got[4][1] == ["customer_id"]
    assert got[5][3] == 2.67 and got[6][3] == 0.12 and got[7][3] == 0.0
    assert got[8][3] == 100000.01
    assert got[9][1] == ["price"] and got[10][1] == ["price"]
    assert got[11][1] == ["order_id"] and got[12][1] == ["category"]
    assert got[13][1] == ["category", "quantity"]
    assert got[14][1] == ["value"] and got[15][1] == ["value"] and got[16][1] == ["value"]
    assert got[17][1] == ["event_type"]
    assert out[18].valid and out[18].timestamp == dt.datetime(2026, 3, 4, 8, 0, 0)
    assert got[19] == (True, [], 1, 12.5)
    assert got[20][0]


def test_only_decimal_text_is_a_price(spark):
    texts = ["12.5", " 3 ", "1e3", ".5", "12.5d", "0x1p3", "NaN", "", "7f"]
    out = _validate(spark, C.ORDER_PLACED, [order(price=t) for t in texts])
    assert [r.price for r in out] == [12.5, 3.0, 1000.0, 0.5] + [None] * 5


def test_times_name_no_zone(spark):
    texts = ["2026-03-04T10:00:00Z", "2026-03-04 10:00", "2026-03-04T10:00:00 Europe/Paris", "2026-03-04T10:00:00UTC"]
    out = _validate(spark, C.ORDER_PLACED, [order(timestamp=t) for t in texts])
    assert [r.valid for r in out] == [True, True, False, False]


def test_last_repeated_key_counts(spark):
    text = json.dumps(order(quantity=1))
    (row,) = _validate(spark, C.ORDER_PLACED, [text[:-1] + ', "quantity": 500}'])
    assert row.errors == ["quantity"]


def test_prices_print_without_exponent(spark):
    values = [1e7, 12345678.25, 5e-4, -1.5e-5, 1.25, 0.0, 1e22, 123456789012.0, float("nan"), float("-inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r.t for r in df.select("i", plain_decimal(F.col("x")).alias("t")).orderBy("i").collect()]
    assert got == ["10000000.0", "12345678.25", "0.0005", "-0.000015", "1.25", "0.0", "1" + "0" * 22 + ".0",
                   "123456789012.0", "NaN", "-Infinity"]


def test_generated_order_ids_are_unique(spark):
    out = _validate(spark, C.ORDER_PLACED, [order() for _ in range(50)])
    ids = [r.order_id for r in out]
    assert len(set(ids)) == 50
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i)
               for i in ids)


@pytest.mark.parametrize("hours, zone, valid", [
    (1, "", True), (0, "", False), (-5, "", False), (3, "+02:00", True), (1, "+02:00", False)])
def test_delivery_must_lie_ahead(spark, hours, zone, valid):
    due = (AS_OF + dt.timedelta(hours=hours)).isoformat() + zone
    (row,) = _validate(spark, C.ORDER_SHIPPED, [ship(estimated_delivery=due)])
    assert row.errors == ([] if valid else ["estimated_delivery"])


def test_enumerated_values_are_exact(spark):
    good = [ship(carrier=c) for c in C.CARRIERS]
    bad = [ship(carrier=c.swapcase() + " ") for c in C.CARRIERS]
    assert [r.errors for r in _validate(spark, C.ORDER_SHIPPED, good + bad)] == (
        [[]] * len(good) + [["carrier"]] * len(bad))
    good = [view(device_type=d) for d in C.DEVICE_TYPES]
    bad = [view(device_type=" " + d) for d in C.DEVICE_TYPES]
    assert [r.errors for r in _validate(spark, C.PAGE_VIEW, good + bad)] == (
        [[]] * len(good) + [["device_type"]] * len(bad))


def test_missing_keys_are_named(spark):
    for contract, payload in ((C.ORDER_SHIPPED, ship()), (C.PAGE_VIEW, view())):
        keys = sorted(payload)
        rows = _validate(spark, contract, [{k: v for k, v in payload.items() if k != gone} for gone in keys])
        assert [r.errors for r in rows] == [[k] for k in keys]


def test_dead_letter_names_every_field(spark):
    df = _run(spark, "orders.placed", [order(category="furniture", quantity=0), order()])
    out = C.dead_letters(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.event_type == "order_placed" and r.failed_fields == ["category", "quantity"]
    assert "category" in r.error and "quantity" in r.error and r.error.startswith("2 validation errors")


def test_fill_defaults_keeps_nulls(spark):
    df = _run(spark, "orders.placed", [order(), order(order_id=None, event_type=None),
                                       order(order_id="given", timestamp="2026-01-01T00:00:00")])
    out = {r.offset: r for r in C.fill_defaults(df).collect()}
    assert out[0].order_id_filled and out[0].event_type_filled and out[0].timestamp_filled
    assert out[0].timestamp == "2026-03-04T12:00:00.000000"
    assert not out[1].order_id_filled and out[1].order_id is None and out[1].event_type is None
    assert out[2].order_id == "given" and out[2].timestamp == "2026-01-01T00:00:00"


def test_serialized_lines_round_trip(spark):
    df = _run(spark, "page.views", [view(customer_id="cliënt_ü", timestamp="2026-03-04T10:00:00.123456Z")])
    line = C.serialize_events(df).collect()[0].line
    obj = json.loads(line)
    assert list(obj) == C.PAGE_VIEW.names
    assert obj["customer_id"] == "cliënt_ü" and obj["timestamp"] == "2026-03-04T10:00:00.123456"


# ---- brute force -----------------------------------------------------------

_SPEC = {c.topic: c for c in C.CONTRACTS}


def _py_datetime(v):
    if not isinstance(v, str) or not re.match(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?$", v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _py_errors(topic, value, as_of):
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ["value"], None
    contract = _SPEC[topic]
    errors, price = [], None
    for f in contract.fields:
        if f.name not in obj:
            if f.default is None:
                errors.append(f.name)
            continue
        v = obj[f.name]
        ok = v is not None
        if ok and f.kind == "text":
            ok = isinstance(v, str) and (f.allowed is None or v in f.allowed)
        elif ok and f.kind == "count":
            if isinstance(v, bool):
                ok = False
            elif isinstance(v, int):
                n = v
            elif isinstance(v, float):
                n = int(v) if math.isfinite(v) and v.is_integer() else None
            elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                n = int(v)
            else:
                n = None
            ok = ok and n is not None and f.bounds[0] <= n <= f.bounds[1]
        elif ok and f.kind == "price":
            x = None
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                x = float(v)
            elif isinstance(v, str) and "_" not in v:
                try:
                    x = float(v)
                except ValueError:
                    x = None
            ok = x is not None and math.isfinite(x) and x > 0
            price = round(x, 2) if ok else None
        elif ok and f.kind == "datetime":
            t = _py_datetime(v)
            ok = t is not None and (not f.after_as_of or t > as_of)
        if not ok:
            errors.append(f.name)
    return sorted(errors), price


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    msgs = read_messages(spark, base, tuple(_SPEC))
    raw = {(r.topic, r.partition, r.offset): r for r in msgs.collect()}
    got = {}
    for contract in C.CONTRACTS:
        for r in C.validate(msgs.filter(F.col("topic") == contract.topic), contract).collect():
            got[(r.topic, r.partition, r.offset)] = (r.errors, getattr(r, "price", None))
    assert got.keys() == raw.keys()
    mismatches = []
    for key, r in raw.items():
        as_of = r.broker_ts.replace(tzinfo=None) if r.broker_ts.tzinfo else r.broker_ts
        want_errors, want_price = _py_errors(r.topic, r.value, as_of)
        errors, price = got[key]
        if errors != want_errors or (r.topic == "orders.placed" and not errors and price != want_price):
            mismatches.append((key, r.value, errors, want_errors, price, want_price))
    assert not mismatches, mismatches[:5]


def test_route_counts_equal_valid_counts(spark, sf_dir):
    msgs = read_messages(spark, sf_dir, tuple(_SPEC))
    routed = {r.destination: r["count"] for r in
              C.route(C.validate_all(msgs)).groupBy("destination").count().collect()}
    for contract in C.CONTRACTS:
        valid = C.validate_topic(msgs, contract).filter("valid").count()
        assert routed.get(contract.topic, 0) == valid
    total = msgs.count()
    assert sum(routed.values()) == total


def test_dead_letters_and_lines_cover_each_message_once(spark, sf_dir):
    msgs = read_messages(spark, sf_dir, tuple(_SPEC))
    validity = C.validate_all(msgs)
    rejected = validity.filter(~F.col("valid")).count()
    dead = C.dead_letters(msgs)
    assert dead.count() == rejected
    assert dead.filter(F.col("topic").isNull() | F.col("error").isNull()).count() == 0
    lines = C.serialize_events(msgs)
    assert lines.count() == msgs.count() - rejected
    assert lines.filter(F.col("line").isNull()).count() == 0


def _py_field_state(obj, field):
    if not isinstance(obj, dict) or field.name not in obj:
        return "absent", None
    v = obj[field.name]
    if v is None:
        return "null", None
    if field.kind == "text":
        return ("ok", v) if isinstance(v, str) else ("bad", None)
    if field.kind == "count":
        n = None
        if isinstance(v, bool):
            n = None
        elif isinstance(v, int):
            n = v
        elif isinstance(v, float) and math.isfinite(v) and v.is_integer():
            n = int(v)
        elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
        ok = n is not None and -2**31 <= n < 2**31
        return ("ok", str(n)) if ok else ("bad", None)
    if field.kind == "price":
        x = None
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            x = float(v)
        elif isinstance(v, str) and "_" not in v:
            try:
                x = float(v)
            except ValueError:
                x = None
        if x is None:
            return "bad", None
        text = "NaN" if math.isnan(x) else ("Infinity" if x == math.inf else
                                            "-Infinity" if x == -math.inf else repr(x))
        return "ok", text
    t = _py_datetime(v)
    return ("ok", t.strftime("%Y-%m-%d %H:%M:%S.%f")) if t is not None else ("bad", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coerce_fields_matches_brute_force(spark, data_root, folder):
    msgs = read_messages(spark, os.path.join(data_root, folder), ("orders.placed",))
    got = {(r.partition, r.offset, r.field): (r.state, r.value)
           for r in C.coerce_fields(msgs).collect()}
    want = {}
    for r in msgs.collect():
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        for f in C.ORDER_PLACED.fields:
            want[(r.partition, r.offset, f.name)] = _py_field_state(obj, f)
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_rounding_matches_python(spark, data_root, folder):
    msgs = read_messages(spark, os.path.join(data_root, folder), ("orders.placed",))
    got = {(r.partition, r.offset): (r.price_in, r.price) for r in C.normalize_price(msgs).collect()}
    want = {}
    for r in msgs.collect():
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        state, text = _py_field_state(obj, C.ORDER_PLACED.field("price"))
        if state != "ok":
            continue
        x = float(obj["price"])
        if math.isfinite(x) and x > 0:
            want[(r.partition, r.offset)] = (x, round(x, 2))
    assert got == want


def test_fill_defaults_matches_brute_force(spark, sf_dir):
    msgs = read_messages(spark, sf_dir, tuple(_SPEC))
    got = {(r.topic, r.partition, r.offset): r for r in C.fill_defaults(msgs).collect()}
    seen_ids = set()
    count = 0
    for r in msgs.collect():
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        key = (r.topic, r.partition, r.offset)
        if not isinstance(obj, dict):
            assert key not in got
            continue
        count += 1
        g = got[key]
        assert g.event_type_filled == ("event_type" not in obj)
        assert g.timestamp_filled == ("timestamp" not in obj)
        is_order = r.topic == "orders.placed"
        assert g.order_id_filled == (is_order and "order_id" not in obj)
        if not g.timestamp_filled and isinstance(obj["timestamp"], str):
            assert g.timestamp == obj["timestamp"]
        if g.order_id_filled:
            assert g.order_id not in seen_ids
            seen_ids.add(g.order_id)
        elif is_order and isinstance(obj.get("order_id"), str):
            assert g.order_id == obj["order_id"]
        if not is_order:
            assert g.order_id is None
    assert count == len(got)


def test_payload_fields_show_what_arrives(spark):
    # Made-up payloads of every JSON type, one repeated key and three that are no objects.
    values = ['{"price": 1, "extra": {"a": 1}}', '{"price": NaN, "extra": [1]}', '{"price": "1", "Price": true}',
              '{"price": 1, "price": null}', "{}", "[1]", None, '{"price": 1']
    rows = [("orders.placed", 0, i, dt.datetime(2026, 3, 4, 10, i), v) for i, v in enumerate(values)]
    rows.append(("orders.dlq", 0, 0, dt.datetime(2026, 3, 4, 10), '{"error": "e"}'))
    found = C.payload_fields(spark.createDataFrame(
        rows, "topic string, partition int, offset long, broker_ts timestamp, value string"))
    assert {tuple(r)[:5] for r in found.collect()} == {
        ("orders.placed", "price", "number", True, 2), ("orders.placed", "price", "string", True, 1),
        ("orders.placed", "price", "null", True, 1), ("orders.placed", "Price", "boolean", False, 1),
        ("orders.placed", "extra", "object", False, 1), ("orders.placed", "extra", "array", False, 1),
        ("orders.placed", None, None, False, 3), ("orders.dlq", "error", "string", True, 1)}


@pytest.mark.parametrize("text", [
    "{'a': 1}", '{"a": 1} and more', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '{"a": 1}] {}', '{"a": 1}]]',
    '{"a": 1}],[{"mark": 1}', '{"a": 1}, "b": 2', '[{"a": 1}]', "[]", "7", '"text"', "null", "", '{"a": 1', None])
def test_only_one_json_object_is_an_event(spark, text):
    # Made-up payloads that are deliberately no single JSON object.
    (row,) = _validate(spark, C.PAGE_VIEW, [text])
    assert (row.valid, row.errors) == (False, ["value"])


def test_json_as_python_writes_it(spark):
    text = ' {"price": NaN, "quantity": 2, "category": "home", "customer_id": "c", "product_id": "p"}\n'
    (row,) = _validate(spark, C.ORDER_PLACED, [text])
    assert row.errors == ["price"]
