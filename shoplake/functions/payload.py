"""Column functions that read and coerce fields of JSON payload text.

A payload is parsed once into ``map<string, variant>``. That keeps apart the
four cases an event contract must tell apart for every field:

* absent: the key is not in the map;
* null: the key holds a JSON null;
* well typed: the value's variant type is the one the field needs;
* badly typed: anything else (a number where text belongs, ``2.5`` for a count).

Spark's JSON reader accepts the bare ``NaN`` and ``Infinity`` literals that
Python writes, so such payloads still parse and only their price is rejected.
A payload that is not a JSON object (truncated text, an array, null, an object
with more text after it) gives a null map. Everything here is a built-in expression, so it runs inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_TYPE = "map<string,variant>"

TEXT_TYPES = ("STRING",)
# Variant types that hold a JSON number.
INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")

# The form of an ISO date or date-time, with an optional offset (no zone names);
# the cast checks the values.
_ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
                 r"(Z|[+-]\d{2}(:?\d{2})?)?)?$")
# Decimal numbers; the cast alone would also take ``12.5d`` and ``0x1p3``.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DIGITS = r"^-?[0-9]+$"


def parse_payload(value: str | Column) -> Column:
    """JSON text to ``map<string, variant>``; null unless the text is one JSON object and nothing else.

    Spark's reader stops at the end of the first value and ignores what follows.
    So the text is read as the only element of a list that a second list must
    follow, with a number in it that depends on the text. Text after the object
    breaks that form.

    Of a repeated key the last value counts. The JSON reader keeps every entry,
    so the map is built again under the session's last-wins policy.
    """
    c = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(c)
    framed = F.concat(F.lit("[["), c, F.lit('],[{"mark":'), mark.cast("string"), F.lit("}]]"))
    lists = F.from_json(framed, f"array<array<{PAYLOAD_TYPE}>>", {"allowSingleQuotes": "false"})
    alone = ((F.size(lists) == 2) & (F.size(lists[0]) == 1)
             & (F.try_variant_get(lists[1][0]["mark"], "$", "bigint") == mark))
    return F.when(alone, F.map_from_entries(F.map_entries(lists[0][0])))


def is_object(payload: Column) -> Column:
    return payload.isNotNull()


def present(payload: Column, name: str) -> Column:
    """True when the key exists (even with a JSON null); false for no object."""
    return F.coalesce(F.map_contains_key(payload, F.lit(name)), F.lit(False))


def raw(payload: Column, name: str) -> Column:
    """The field's variant, null when absent."""
    return F.try_element_at(payload, F.lit(name))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def as_text(v: Column, t: Column | None = None, text: Column | None = None) -> tuple[Column, Column]:
    """(ok, value) for a field that must be a JSON string.

    ``t`` and ``text`` may carry the variant's type name and text, computed
    once per field beforehand; otherwise they are derived here.
    """
    t = variant_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string") if text is None else text
    ok = F.coalesce(t == F.lit("STRING"), F.lit(False))
    return ok, F.when(ok, text)


def as_whole_number(v: Column, t: Column | None = None,
                    text: Column | None = None) -> tuple[Column, Column]:
    """(ok, value) for an integer field.

    Accepted: a JSON integer, a number with a zero fraction (``2.0``) and text
    of digits (``"2"``); rejected: a fraction (``2.5``), other text, and values
    outside the 32-bit range.
    """
    t = variant_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string") if text is None else text
    dec = F.try_variant_get(v, "$", "decimal(38,18)")
    dbl = F.try_variant_get(v, "$", "double")
    number = (
        F.when(t.isin(*INTEGRAL_TYPES), F.try_variant_get(v, "$", "decimal(38,0)"))
        .when(t.startswith("DECIMAL") & (dec == F.floor(dec)), dec.cast("decimal(38,0)"))
        .when(t.isin(*_FLOAT_TYPES) & ~F.isnan(dbl) & (F.abs(dbl) < F.lit(1e18))
              & (dbl == F.floor(dbl)), dbl.cast("decimal(38,0)"))
        .when((t == F.lit("STRING")) & text.rlike(_DIGITS), text.try_cast("decimal(38,0)"))
    )
    value = number.try_cast("int")
    return F.coalesce(value.isNotNull(), F.lit(False)), value


def as_number(v: Column, t: Column | None = None,
              text: Column | None = None) -> tuple[Column, Column]:
    """(ok, value) for a floating field: any JSON number, NaN and infinities
    included, or the text of a decimal number."""
    t = variant_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string") if text is None else text
    number = (F.when(is_number(t), F.try_variant_get(v, "$", "double"))
              .when((t == F.lit("STRING")) & text.rlike(_DECIMAL), text.try_cast("double")))
    return F.coalesce(number.isNotNull(), F.lit(False)), number


def parse_datetime(text: Column) -> Column:
    """ISO date-time text to a UTC timestamp: an offset or ``Z`` is applied and
    text without one is taken as UTC (the session zone). Null if unreadable."""
    return F.when(text.rlike(_ISO_DATETIME), F.try_to_timestamp(text))


def as_datetime(v: Column, t: Column | None = None,
                text: Column | None = None) -> tuple[Column, Column]:
    """(ok, value) for a date-time field, which must be ISO text."""
    is_text, text = as_text(v, t, text)
    value = F.when(is_text, parse_datetime(text))
    return F.coalesce(value.isNotNull(), F.lit(False)), value


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def plain_decimal(x: Column) -> Column:
    """A double's shortest text without an exponent: ``10000000.0``, ``0.0005``."""
    text = x.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"^-|\.0$|\.", "")
    whole = F.rpad(digits, exponent + 1, F.lit("0"))
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return (F.when(~text.contains("E"), text).when(exponent > 0, large).otherwise(small))


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even.

    This is what Python's ``round(x, 2)`` does: 2.675 is stored just below
    2.675 and becomes 2.67, 0.125 is an exact tie and becomes 0.12. Spark's
    ``round`` and ``bround`` work on the shortest decimal text instead and give
    2.68; ``format_number`` formats the exact binary value with half-even
    rounding, so its text, without grouping commas, is the right decimal.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").try_cast("double")


def micros_text(ts: Column) -> Column:
    """A timestamp as naive UTC ISO text with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def name_based_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given columns (an MD5, name-based id).

    It is unique for unique inputs and, unlike ``uuid()``, the same when a
    task is retried or a stage recomputed, so a replayed message keeps its id.
    """
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    variant_nibble = F.lower(F.conv(
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)
        .cast("string"), 10, 16))
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"),
                    F.substring(h, 14, 3), F.lit("-"), variant_nibble, F.substring(h, 18, 3),
                    F.lit("-"), F.substring(h, 21, 12))


def kept(pairs: list[tuple[Column, Column]]) -> Column:
    """The values whose flag holds, in the given order, as one array.

    Built as a concatenation of zero- or one-element arrays, which stays in
    generated code; ``array_compact`` and ``array_sort`` are lambda functions
    and would drop the whole projection to row-by-row interpretation.
    """
    return F.concat(*[F.when(flag, F.array(value)).otherwise(F.array_repeat(value, 0))
                      for flag, value in pairs])
