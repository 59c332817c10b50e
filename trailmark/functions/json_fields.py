"""Strict JSON checks on message bodies, as column expressions.

A body is parsed once into a VARIANT with ``try_parse_json``, which rejects
single quotes, truncation, bare NaN and empty text.  The JSON type of each
field is then read with ``schema_of_variant``, so a number sent as text (a
price of ``"9.99"``) is told apart from a real number.  Everything stays in
JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.schemas import EventKind

JSON_WHITESPACE = " \t\r\n"
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")


def body_text(value: Column) -> Column:
    """The message bytes as text, without validation."""
    return value.cast("string")


def end_mark(text: Column) -> Column:
    """A mark that the body can't contain, as it is the body's own checksum."""
    return F.sha2(text, 256)


def parse_body(text: Column) -> Column:
    """VARIANT array of the body and its end mark, NULL when the body is not strict JSON.

    The parser ignores what follows the first value, so the body is put in an
    array: only a body that is exactly one value leaves the mark in second place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end_mark(text), F.lit('"]')))


def is_one_value(doc: Column, text: Column) -> Column:
    """Whether ``parse_body`` has found exactly one JSON value in ``text``."""
    return F.coalesce(F.try_variant_get(doc, "$[1]", "string") == end_mark(text), F.lit(False))


def field_kind(doc: Column, field: str) -> Column:
    """JSON type name of a top-level field; NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(doc, f"$[0].{field}", "variant"))


def is_absent(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def is_integer_kind(kind: Column) -> Column:
    # Integers beyond 64 bits arrive as DECIMAL(n,0) with n of 19 or more; shorter ones were written as 7.0.
    return kind.isin(*INTEGER_KINDS) | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL(")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def checked_fields(kind: EventKind) -> tuple[str, ...]:
    return (*kind.required, *kind.texts, *kind.numbers)


def field_kinds(doc: Column, kind: EventKind) -> Column:
    """Struct of the JSON type name of every checked field, one ``schema_of_variant`` each."""
    return F.struct(*[field_kind(doc, f).alias(f) for f in checked_fields(kind)])


def reject_reason(value: Column, one_value: Column, kind: EventKind, kinds: Column) -> Column:
    """First failed check of a message body, NULL for a valid event.

    ``one_value`` is ``is_one_value`` of the same message and ``kinds`` its
    ``field_kinds``, both best computed once by the caller.
    Order: invalid_utf8, invalid_json, not_object, missing_field, bad_type.
    """
    text = body_text(value)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    opens_object = trimmed.startswith("{")
    kinds = {f: kinds[f] for f in checked_fields(kind)}
    missing = _any([is_absent(kinds[f]) for f in kind.required])
    bad_required = _any([~((kinds[f] == "STRING") | is_integer_kind(kinds[f])) for f in kind.required])
    bad_text = _any([~is_absent(kinds[f]) & (kinds[f] != "STRING") for f in kind.texts])
    bad_number = _any([~is_absent(kinds[f]) & ~is_number_kind(kinds[f]) for f in kind.numbers])
    return (
        F.when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(~one_value, F.lit("invalid_json"))
        .when(~opens_object, F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(bad_required | bad_text | bad_number, F.lit("bad_type"))
    )


def typed_fields(doc: Column, kind: EventKind) -> Column:
    """Struct of the parsed body's fields as typed columns in wire order, all read in one pass.

    Required fields and texts become their decoded text (integers as decimal
    text); numbers become doubles.  Absent or null fields are NULL.
    """
    types = ", ".join(f"{f}: {'double' if f in kind.numbers else 'string'}" for f in kind.fields)
    return F.try_variant_get(doc, "$[0]", f"struct<{types}>")
