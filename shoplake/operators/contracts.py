"""Event contracts: declared once, applied as column expressions.

Each event type (order placed, order shipped, page view) is declared as a
``Contract``: its topic, lake table and an ordered list of fields with their
type, allowed values, bounds and defaults. From that one declaration come the
validation expressions, the typed output schema, the dead-letter text and the
JSON serialisation. Validation is a single projection with no shuffle and no
state, so it runs unchanged on batch and streaming DataFrames.

Input rows carry the raw message: ``topic, partition, offset, value`` and an
``as_of`` time (the moment of validation; ``broker_ts`` when replaying the
broker log). The rules:

* the value must be a JSON object (else the only failed field is ``value``);
* unknown keys are ignored; an absent key gets its default if it has one;
  a key present with JSON null is never filled and fails;
* text fields must be JSON strings (numbers are rejected, empty text passes);
* enumerations are exact (case and blanks count);
* counts accept integers, zero-fraction numbers and digit text;
* prices must be finite and above 0 and are then rounded to 2 decimals;
* date-times are ISO text, an offset converted to UTC, naive taken as UTC;
* a delivery estimate must lie strictly after ``as_of``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import payload as P
from shoplake.sources.tables import DLQ_TOPIC

# Allowed values, as the event definitions list them.
ORDER_CATEGORIES = ("electronics", "clothing", "home", "sports", "books", "beauty")
CARRIERS = ("UPS", "FedEx", "USPS", "DHL")
DEVICE_TYPES = ("desktop", "mobile", "tablet")


@dataclass(frozen=True)
class Rule:
    """A condition that a user adds to a field.

    ``check`` gets the typed values of the event by field name and returns a
    boolean column; null counts as broken. It applies only where the field and
    those named in ``uses`` pass their own checks.
    """

    check: Callable[[dict[str, Column]], Column]
    reason: str
    uses: tuple[str, ...] = ()


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "text", "count", "price" or "datetime"
    allowed: tuple[str, ...] | None = None
    bounds: tuple[int, int] | None = None
    default: str | None = None  # "event_type", "new_id" or "as_of"
    after_as_of: bool = False
    rule: Rule | None = None

    @property
    def spark_type(self) -> str:
        return {"text": "string", "count": "int", "price": "double",
                "datetime": "timestamp"}[self.kind]


@dataclass(frozen=True)
class Contract:
    event_type: str
    topic: str
    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    def allowing(self, added: dict[str, tuple[str, ...]]) -> Contract:
        """A copy of this contract that also accepts the ``added`` values of fields with a fixed set."""
        return replace(self, fields=tuple(
            replace(f, allowed=f.allowed + tuple(added[f.name])) if f.allowed and f.name in added else f
            for f in self.fields))

    def with_rule(self, name: str, rule: Rule) -> Contract:
        """A copy of this contract whose field ``name`` must also keep ``rule``."""
        self.field(name)
        return replace(self, fields=tuple(
            replace(f, rule=rule) if f.name == name else f for f in self.fields))


ORDER_PLACED = Contract("order_placed", "orders.placed", "orders_placed", (
    Field("event_type", "text", allowed=("order_placed",), default="event_type"),
    Field("order_id", "text", default="new_id"),
    Field("customer_id", "text"),
    Field("product_id", "text"),
    Field("category", "text", allowed=ORDER_CATEGORIES),
    Field("quantity", "count", bounds=(1, 100)),
    Field("price", "price"),
    Field("timestamp", "datetime", default="as_of"),
))

ORDER_SHIPPED = Contract("order_shipped", "orders.shipped", "orders_shipped", (
    Field("event_type", "text", allowed=("order_shipped",), default="event_type"),
    Field("order_id", "text"),
    Field("carrier", "text", allowed=CARRIERS),
    Field("tracking_number", "text"),
    Field("estimated_delivery", "datetime", after_as_of=True),
    Field("timestamp", "datetime", default="as_of"),
))

PAGE_VIEW = Contract("page_view", "page.views", "page_views", (
    Field("event_type", "text", allowed=("page_view",), default="event_type"),
    Field("session_id", "text"),
    Field("customer_id", "text"),
    Field("product_id", "text"),
    Field("page_url", "text"),
    Field("device_type", "text", allowed=DEVICE_TYPES),
    Field("timestamp", "datetime", default="as_of"),
))

CONTRACTS = (ORDER_PLACED, ORDER_SHIPPED, PAGE_VIEW)
BY_TOPIC = {c.topic: c for c in CONTRACTS}
BY_TABLE = {c.table: c for c in CONTRACTS}


def _coerce(field: Field, v: Column, t: Column | None = None,
            text: Column | None = None) -> tuple[Column, Column]:
    if field.kind == "text":
        return P.as_text(v, t, text)
    if field.kind == "count":
        return P.as_whole_number(v, t, text)
    if field.kind == "price":
        return P.as_number(v, t, text)
    return P.as_datetime(v, t, text)


ALL_FIELDS = tuple(dict.fromkeys(f.name for c in CONTRACTS for f in c.fields))


def prepare(messages: DataFrame) -> DataFrame:
    """Parse each payload once and pull out every declared field's variant.

    Later expressions refer to these columns instead of repeating the parse;
    the optimizer keeps the projections apart because the parse is not cheap.
    """
    parsed = messages.withColumn("_payload", P.parse_payload(F.col("value")))
    return parsed.select(
        "*",
        *[P.present(F.col("_payload"), n).alias(f"_has_{n}") for n in ALL_FIELDS],
        *[P.raw(F.col("_payload"), n).alias(f"_v_{n}") for n in ALL_FIELDS])


def _coerced(prepared: DataFrame, contracts: tuple[Contract, ...]) -> DataFrame:
    """Add each declared field's coerced value and type flag, once per field.

    The variant's type name and text are computed first, in their own
    projection, so every coercion rule reuses them instead of asking again.
    """
    fields = {f.name: f for c in contracts for f in c.fields}
    typed = prepared.select(
        "*", *[P.variant_type(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in fields],
        *[F.try_variant_get(F.col(f"_v_{n}"), "$", "string").alias(f"_s_{n}") for n in fields])
    cols = []
    for n, f in fields.items():
        v = F.col(f"_v_{n}")
        ok, value = _coerce(f, v, F.col(f"_t_{n}"), F.col(f"_s_{n}"))
        cols += [ok.alias(f"_ok_{n}"), value.alias(f"_val_{n}"),
                 (F.col(f"_t_{n}") == F.lit("VOID")).alias(f"_null_{n}")]
    return typed.select("*", *cols)


def _field_check(contract: Contract, field: Field, as_of: Column,
                 new_id: Column) -> tuple[Column, Column, Column, Column]:
    """(ok, typed value after defaults, reason when failing, filled flag),
    over the columns ``_coerced`` adds."""
    is_present = F.col(f"_has_{field.name}")
    coerced_ok, value = F.col(f"_ok_{field.name}"), F.col(f"_val_{field.name}")

    rule_reason = F.lit(None).cast("string")
    rule_ok = F.lit(True)
    if field.allowed is not None:
        rule_ok = value.isin(*field.allowed)
        rule_reason = F.lit("not an allowed value")
    elif field.bounds is not None:
        lo, hi = field.bounds
        rule_ok = value.between(lo, hi)
        rule_reason = F.lit(f"must be between {lo} and {hi}")
    elif field.kind == "price":
        rule_ok = P.is_finite(value) & (value > 0)
        rule_reason = F.when(P.is_finite(value), F.lit("must be greater than 0")).otherwise(
            F.lit("must be a finite number"))
    elif field.after_as_of:
        rule_ok = value > as_of
        rule_reason = F.lit("must be in the future")

    type_reason = {"text": "must be a string", "count": "not a whole number",
                   "price": "must be a number", "datetime": "not a valid date-time"}[field.kind]
    reason = (F.when(~is_present, F.lit("required"))
              .when(F.col(f"_null_{field.name}"), F.lit("must not be null"))
              .when(~coerced_ok, F.lit(type_reason))
              .otherwise(rule_reason))
    ok = is_present & coerced_ok & F.coalesce(rule_ok, F.lit(False))

    filled = F.lit(False)
    if field.default is not None:
        default = {"event_type": F.lit(contract.event_type), "new_id": new_id,
                   "as_of": as_of}[field.default]
        filled = P.is_object(F.col("_payload")) & ~is_present
        ok = ok | filled
        value = F.when(filled, default).otherwise(value)
        reason = F.when(~filled, reason)
    if field.kind == "price":
        value = P.round_half_even_2(value)
    return ok, value.cast(field.spark_type), reason, filled


def _p(contract: Contract, name: str) -> str:
    return f"_{contract.event_type}__{name}"


def _rule_columns(contract: Contract) -> dict[str, Column]:
    """The pass flags and reasons of fields with a rule of the user's, over the
    columns of the fields' own checks."""
    values = {f.name: F.col(_p(contract, f.name + "_value")) for f in contract.fields}
    out = {}
    for f in contract.fields:
        if f.rule is None:
            continue
        ok, reason = (_p(contract, f.name + part) for part in ("_ok", "_reason"))
        broken = F.col(ok) & ~F.coalesce(f.rule.check(values), F.lit(False))
        for name in f.rule.uses:
            broken = broken & F.col(_p(contract, name + "_ok"))
        out[ok] = F.col(ok) & ~broken
        out[reason] = F.when(broken, F.lit(f.rule.reason)).otherwise(F.col(reason))
    return out


def add_checks(prepared: DataFrame, contracts: tuple[Contract, ...], as_of: Column,
               id_parts: list[Column], by_topic: bool = False) -> DataFrame:
    """Add the contract checks to rows that ``prepare`` produced, in stages.

    Stage one computes each field's pass flag, typed value, failure reason
    and default flag, to which the user's own rules are then added; stage two
    the sorted list of failed fields; stage three validity and the dead-letter
    text. Each stage is its own projection, so
    every check is evaluated once per row instead of once per output column
    that depends on it. With ``by_topic`` a row is checked only by the
    contract of its own topic.

    ``id_parts`` seed the id given to an order that arrives without one, so a
    recomputed message gets the same id.
    """
    new_id = P.name_based_id(*id_parts)
    fields, failed, summary = [], [], []
    for c in contracts:
        mine = F.col("topic") == F.lit(c.topic)
        for f in c.fields:
            ok, value, reason, filled = _field_check(c, f, as_of, new_id)
            if by_topic:
                ok, value, reason, filled = (F.when(mine, x) for x in (ok, value, reason, filled))
            fields += [ok.alias(_p(c, f.name + "_ok")), value.alias(_p(c, f.name + "_value")),
                       reason.alias(_p(c, f.name + "_reason")), filled.alias(_p(c, f.name + "_filled"))]
        by_name = sorted(c.fields, key=lambda f: f.name)
        names = P.kept([(~F.col(_p(c, f.name + "_ok")), F.lit(f.name)) for f in by_name])
        errors = F.when(P.is_object(F.col("_payload")), names).otherwise(F.array(F.lit("value")))
        failed.append(errors.alias(_p(c, "errors")))
        reasons = P.kept([(~F.col(_p(c, f.name + "_ok")),
                           F.concat(F.lit(f.name + ": "), F.col(_p(c, f.name + "_reason"))))
                          for f in by_name])
        reasons = F.when(P.is_object(F.col("_payload")), reasons).otherwise(
            F.array(F.lit("value: not a JSON object")))
        count = F.size(reasons)
        text = F.concat(count.cast("string"),
                        F.when(count == 1, F.lit(" validation error for "))
                        .otherwise(F.lit(" validation errors for ")),
                        F.lit(c.event_type), F.lit("; "), F.array_join(reasons, "; "))
        valid = F.size(F.col(_p(c, "errors"))) == 0
        summary += [valid.alias(_p(c, "valid")), F.when(~valid, text).alias(_p(c, "error_text"))]
    checked = _coerced(prepared, contracts).select("*", *fields)
    rules = {name: column for c in contracts for name, column in _rule_columns(c).items()}
    if rules:
        checked = checked.withColumns(rules)
    return checked.select("*", *failed).select("*", *summary)


def validation_columns(contract: Contract) -> dict[str, Column]:
    """``valid``, ``errors``, ``error_text`` and the typed fields (null on
    rejects) of ``contract``, over the columns ``add_checks`` adds."""
    valid = F.col(_p(contract, "valid"))
    cols = {"valid": valid, "errors": F.col(_p(contract, "errors")),
            "error_text": F.col(_p(contract, "error_text"))}
    for f in contract.fields:
        cols[f.name] = F.when(valid, F.col(_p(contract, f.name + "_value")))
        cols[f"_{f.name}_filled"] = F.col(_p(contract, f.name + "_filled"))
    return cols


def validate(messages: DataFrame, contract: Contract, as_of: str | Column = "broker_ts",
             keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Apply ``contract`` to raw messages of its topic.

    Returns ``keep`` columns, ``valid``, ``errors`` (sorted failed field names,
    ``["value"]`` for a payload that is not an object), ``error_text`` and the
    contract's typed fields (null on rejected rows).
    """
    as_of_col = F.col(as_of) if isinstance(as_of, str) else as_of
    id_parts = [F.col(c) for c in keep] if keep else [F.col("value")]
    checked = add_checks(prepare(messages), (contract,), as_of_col, id_parts)
    cols = validation_columns(contract)
    return checked.select(*keep, *[c.alias(n) for n, c in cols.items() if not n.startswith("_")])


def validate_topic(messages: DataFrame, contract: Contract,
                   as_of: str | Column = "broker_ts") -> DataFrame:
    """The output of ``validate`` for one topic's distinct messages, as
    (partition, offset, valid, errors, typed fields...)."""
    out = validate(messages.filter(F.col("topic") == contract.topic), contract, as_of)
    return out.select("partition", "offset", "valid", "errors", *contract.names)


def by_topic(per_topic: dict[str, Column]) -> Column:
    """One expression choosing, per row, the entry of the row's topic."""
    expr = None
    for topic, value in per_topic.items():
        is_topic = F.col("topic") == topic
        expr = F.when(is_topic, value) if expr is None else expr.when(is_topic, value)
    return expr


def checked_events(messages: DataFrame, as_of: str | Column = "broker_ts",
                   other_topics: bool = False, contracts: tuple[Contract, ...] = CONTRACTS) -> DataFrame:
    """Messages of the three event topics with every check of their own
    topic's contract added (see ``add_checks``), parsed and checked once.
    With ``other_topics`` the rest stay too, with null checks."""
    if not other_topics:
        messages = messages.filter(F.col("topic").isin(*BY_TOPIC))
    as_of_col = F.col(as_of) if isinstance(as_of, str) else as_of
    id_parts = [F.col("topic"), F.col("partition"), F.col("offset")]
    return add_checks(prepare(messages), contracts, as_of_col, id_parts, by_topic=True)


def topic_event_type() -> Column:
    """The event type each event topic carries."""
    return by_topic({c.topic: F.lit(c.event_type) for c in CONTRACTS})


def validate_all(messages: DataFrame, as_of: str | Column = "broker_ts",
                 other_topics: bool = False) -> DataFrame:
    """Validity of every message of the three event topics, by its topic's contract.

    One projection over all three topics; each row is checked by the contract
    of its own topic, so the messages are read and parsed once. Returns
    ``topic, partition, offset, broker_ts, valid, errors, error_text, event_type``
    where ``event_type`` is the type the topic carries. With ``other_topics``
    messages of further topics stay, with a null validity.
    """
    checked = checked_events(messages, as_of, other_topics)
    cols = {c.topic: validation_columns(c) for c in CONTRACTS}
    return checked.select(
        "topic", "partition", "offset", "broker_ts",
        *[by_topic({t: v[n] for t, v in cols.items()}).alias(n)
          for n in ("valid", "errors", "error_text")],
        topic_event_type().alias("event_type"))


def rows_where(df: DataFrame, flag: str | Column, columns: list[str | Column]) -> DataFrame:
    """The given columns of the rows where ``flag`` holds.

    A plain ``filter`` on a validity flag would be pushed below the staged
    checks with the whole check expression inlined into it, so the checks
    would run twice; emitting each row as a zero- or one-element array and
    inlining it keeps the checks in their projections and evaluates them once.
    """
    f = F.col(flag) if isinstance(flag, str) else flag
    return df.select(F.inline(F.when(f, F.array(F.struct(*columns)))))


def route(validated: DataFrame) -> DataFrame:
    """Destination topic of each validated message: its own topic or the DLQ."""
    return validated.select(
        "topic", "partition", "offset",
        F.when(F.col("valid"), F.col("topic")).otherwise(F.lit(DLQ_TOPIC)).alias("destination"))


def dead_letters(messages: DataFrame, as_of: str | Column = "broker_ts") -> DataFrame:
    """One dead-letter record per rejected message of the event topics.

    ``event_type`` is the type the topic carries, whatever the payload claims;
    ``failed_fields`` are the sorted failed field names; ``error`` names every
    failed field with a reason; the original payload is kept. One pass: each
    message is parsed once and checked by its own topic's contract.
    """
    checked = checked_events(messages, as_of)
    cols = {c.topic: validation_columns(c) for c in CONTRACTS}
    valid = by_topic({t: v["valid"] for t, v in cols.items()})
    return rows_where(checked, ~valid, [
        "topic", "partition", "offset", topic_event_type().alias("event_type"),
        by_topic({t: v["errors"] for t, v in cols.items()}).alias("failed_fields"),
        by_topic({t: v["error_text"] for t, v in cols.items()}).alias("error"),
        F.col("value").alias("payload")])


def fill_defaults(messages: DataFrame) -> DataFrame:
    """Defaults for keys an event omits; explicit nulls are kept.

    Only messages whose value is a JSON object. ``timestamp`` is the original
    text when present, else ``broker_ts`` as ISO text with microseconds;
    ``order_id`` is filled for orders only.
    """
    topic_type = topic_event_type()
    is_order = F.col("topic") == F.lit(ORDER_PLACED.topic)

    def text_of(name: str) -> Column:
        return F.try_variant_get(F.col(f"_v_{name}"), "$", "string")

    et_filled = ~F.col("_has_event_type")
    ts_filled = ~F.col("_has_timestamp")
    id_filled = is_order & ~F.col("_has_order_id")
    new_id = P.name_based_id(F.col("topic"), F.col("partition"), F.col("offset"))
    return (prepare(messages.filter(F.col("topic").isin(*BY_TOPIC)))
            .filter(F.col("_payload").isNotNull())
            .select("topic", "partition", "offset",
                    et_filled.alias("event_type_filled"),
                    ts_filled.alias("timestamp_filled"),
                    id_filled.alias("order_id_filled"),
                    F.when(et_filled, topic_type).otherwise(text_of("event_type")).alias("event_type"),
                    F.when(ts_filled, P.micros_text(F.col("broker_ts")))
                    .otherwise(text_of("timestamp")).alias("timestamp"),
                    F.when(id_filled, new_id).when(is_order, text_of("order_id"))
                    .alias("order_id")))


def coerce_fields(messages: DataFrame, contract: Contract = ORDER_PLACED) -> DataFrame:
    """One row per message and declared field: its state and coerced value.

    ``state`` is ``absent`` (key missing, or no JSON object at all), ``null``,
    ``ok`` or ``bad``; ``value`` is the coerced value as text when ``ok``:
    text unchanged, counts as plain integers, prices in shortest decimal form
    without an exponent, date-times as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``. Ranges and sets
    are not checked here.
    """
    payload = F.col("_payload")
    rows = []
    for f in contract.fields:
        v = P.raw(payload, f.name)
        ok, value = _coerce(f, v)
        if f.kind == "datetime":
            text = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif f.kind == "price":
            text = P.plain_decimal(value)
        else:
            text = value.cast("string")
        state = (F.when(~P.present(payload, f.name), F.lit("absent"))
                 .when(P.is_json_null(v), F.lit("null"))
                 .when(ok, F.lit("ok")).otherwise(F.lit("bad")))
        rows.append(F.struct(F.lit(f.name).alias("field"), state.alias("state"),
                             F.when(ok, text).alias("value")))
    return (messages.filter(F.col("topic") == contract.topic)
            .withColumn("_payload", P.parse_payload(F.col("value")))
            .select("partition", "offset", F.inline(F.array(*rows))))


def normalize_price(messages: DataFrame) -> DataFrame:
    """Accepted order prices before and after rounding to two decimals.

    Only order messages whose value is an object with a finite price above 0.
    """
    parsed = (messages.filter(F.col("topic") == ORDER_PLACED.topic)
              .select("partition", "offset", P.raw(P.parse_payload("value"), "price").alias("_price")))
    ok, price = P.as_number(F.col("_price"))
    read = parsed.select("partition", "offset", F.when(ok, price).alias("price_in"))
    accepted = F.coalesce(P.is_finite(F.col("price_in")) & (F.col("price_in") > 0), F.lit(False))
    return rows_where(read, accepted, ["partition", "offset", "price_in",
                                       P.round_half_even_2(F.col("price_in")).alias("price")])


def event_line(contract: Contract, extra: list[Column] | None = None) -> Column:
    """The valid event of ``contract`` as one JSON line (fields in contract
    order, date-times as naive UTC text with microseconds), over the columns
    ``add_checks`` adds; ``extra`` fields follow the contract fields."""
    cols = validation_columns(contract)
    fields = [(P.micros_text(cols[f.name]) if f.kind == "datetime" else cols[f.name]).alias(f.name)
              for f in contract.fields]
    return F.to_json(F.struct(*fields, *(extra or [])), {"ignoreNullFields": "false"})


def serialize_events(messages: DataFrame, as_of: str | Column = "broker_ts") -> DataFrame:
    """``topic, partition, offset, line`` for every valid event of the three
    topics, in one pass over the messages."""
    checked = checked_events(messages, as_of)
    valid = by_topic({c.topic: validation_columns(c)["valid"] for c in CONTRACTS})
    line = by_topic({c.topic: event_line(c) for c in CONTRACTS})
    return rows_where(checked, valid, ["topic", "partition", "offset", line.alias("line")])


def routed_lines(messages: DataFrame, as_of: str | Column = "broker_ts") -> DataFrame:
    """Each message of the three event topics as the line it lands as.

    A valid event becomes its contract fields in order (date-times as naive
    UTC text with microseconds); a reject becomes a dead-letter record with
    ``event_type`` (the topic's type), ``error``, ``failed_fields`` and the
    original ``payload``. Both carry the source coordinates, so every landed
    line can be traced to its message. One projection: each payload is parsed
    once and checked by its own topic's contract. Works on streams.
    """
    checked = checked_events(messages, as_of)
    src = [F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
           F.col("offset").alias("source_offset")]
    lines, valid = {}, {}
    for c in CONTRACTS:
        cols = validation_columns(c)
        dead = F.to_json(F.struct(F.lit(c.event_type).alias("event_type"),
                                  cols["error_text"].alias("error"),
                                  cols["errors"].alias("failed_fields"),
                                  F.col("value").alias("payload"), *src))
        lines[c.topic] = F.when(cols["valid"], event_line(c, src)).otherwise(dead)
        valid[c.topic] = cols["valid"]
    ok = by_topic(valid)
    return checked.select("topic", "partition", "offset", "broker_ts",
                          F.when(ok, F.col("topic")).otherwise(F.lit(DLQ_TOPIC)).alias("destination"),
                          by_topic(lines).alias("line"))


def rejected_messages(messages: DataFrame, as_of: str | Column = "broker_ts") -> DataFrame:
    """Messages that their topic's contract rejects, as they came, with the failed fields as ``earlier_errors``."""
    cols = {c.topic: validation_columns(c) for c in CONTRACTS}
    return rows_where(checked_events(messages, as_of), ~by_topic({t: v["valid"] for t, v in cols.items()}), [
        *messages.columns, by_topic({t: v["errors"] for t, v in cols.items()}).alias("earlier_errors")])


def recheck_rejects(rejects: DataFrame, added: dict[str, tuple[str, ...]],
                    as_of: str | Column = "broker_ts") -> DataFrame:
    """Check ``rejected_messages`` again with the ``added`` values allowed too (field name to values).

    Adds the fields that still fail, the ``destination`` topic and, for an event that now
    passes, its line as ``message``. Save the rejects first: planning both checks in one
    query takes far longer than running them.
    """
    again = checked_events(rejects, as_of, contracts=tuple(c.allowing(added) for c in CONTRACTS))
    cols = {c.topic: validation_columns(c) for c in CONTRACTS}
    valid = by_topic({t: v["valid"] for t, v in cols.items()})
    return again.select(
        "topic", "partition", "offset", "earlier_errors", by_topic({t: v["errors"] for t, v in cols.items()}).alias("errors"),
        F.when(valid, F.col("topic")).otherwise(F.lit(DLQ_TOPIC)).alias("destination"),
        F.when(valid, by_topic({c.topic: event_line(c) for c in CONTRACTS})).alias("message"))


SOURCE_HEADERS = ("source_topic", "source_partition", "source_offset")
#: Topic records as a file-backed topic sink holds them.
RECORD_SCHEMA = "value string, headers array<struct<key: string, value: binary>>, topic string"


def source_headers() -> Column:
    """The source coordinates of a message as headers of the record made from it."""
    return F.array(*[F.struct(F.lit(h).alias("key"), F.col(src).cast("string").cast("binary").alias("value"))
                     for h, src in zip(SOURCE_HEADERS, ("topic", "partition", "offset"))])


def record_sources() -> list[Column]:
    """``topic, partition, offset`` of the message that a topic record was made from."""
    header = lambda name: F.filter("headers", lambda x: x["key"] == F.lit(name))[0]["value"].cast("string")
    return [header(h).cast(kind).alias(name) for h, name, kind in
            zip(SOURCE_HEADERS, ("topic", "partition", "offset"), ("string", "int", "long"))]


def topic_records(messages: DataFrame, as_of: str | Column = "broker_ts") -> DataFrame:
    """Validated events as topic records: a valid event goes to its topic as
    compact JSON with every contract field; a reject goes to the DLQ topic as
    ``{event_type, error}``. The source coordinates travel as record headers.
    One pass: each message is parsed once and checked by its topic's contract."""
    checked = checked_events(messages, as_of)
    cols = {c.topic: validation_columns(c) for c in CONTRACTS}
    valid = by_topic({t: v["valid"] for t, v in cols.items()})
    dead = F.to_json(F.struct(topic_event_type().alias("event_type"),
                              by_topic({t: v["error_text"] for t, v in cols.items()}).alias("error")))
    event = by_topic({c.topic: event_line(c) for c in CONTRACTS})
    return checked.select(
        F.when(valid, F.col("topic")).otherwise(F.lit(DLQ_TOPIC)).alias("topic"),
        F.when(valid, event).otherwise(dead).alias("value"),
        topic_event_type().alias("event_type"), valid.alias("valid"), source_headers().alias("headers"))


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: the messages holding it, and when they first and last arrived.

    Shows where producers drift from the contracts. ``declared`` tells whether
    the topic's events have the field, whatever its type. Messages that are no
    JSON object share one row per topic, without field and type.
    """
    known = {c.topic: c.names for c in CONTRACTS} | {DLQ_TOPIC: ["event_type", "error"]}
    payload = P.parse_payload("value")
    entries = F.transform(F.map_entries(payload), lambda e: F.struct(
        e["key"].alias("field"), P.variant_type(e["value"]).alias("kind")))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("kind")))
    found = messages.select("topic", "broker_ts", F.inline(F.coalesce(entries, nothing)))
    kind = F.col("kind")
    json_type = (F.when(P.is_number(kind), "number").when(kind == "VOID", "null").when(kind.startswith("OBJECT"), "object")
                 .when(kind.startswith("ARRAY"), "array").otherwise(F.lower(kind)))
    declared = F.lit(False)
    for topic, names in known.items():
        declared = F.when(F.col("topic") == topic, F.coalesce(F.col("field").isin(names), F.lit(False))).otherwise(declared)
    return (found.groupBy("topic", "field", json_type.alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"),
                 F.max("broker_ts").alias("last_seen"))
            .select("topic", "field", "json_type", declared.alias("declared"), "messages", "first_seen", "last_seen"))
