"""Decode and parse message envelopes into typed events or quarantine rows.

A message is valid when its bytes are UTF-8, the text is exactly one strict
JSON object, the four required fields are present as JSON strings or
integers, and the optional fields have their declared JSON types.  Invalid
messages keep their raw bytes and the first reason they fail.

Copies of a message (redeliveries) share a ``message_id`` and are whole-row
copies, so one row per ``message_id`` is kept.  Publisher retries carry a new
``message_id`` and stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.json_fields import body_text, field_kinds, is_one_value, parse_body, reject_reason, typed_fields
from trailmark.schemas import CHECKOUT, CLICK, EventKind


def annotate_messages(envelopes: DataFrame, kind: EventKind) -> DataFrame:
    """Envelopes with ``reason`` (NULL when valid) and the typed body fields.

    The body is parsed once, and its fields and their JSON types are read
    once; every check reads those.  Both are emitted by generators (one-element
    ``explode``): the optimizer never pushes a filter below a generator's
    output, so a later validity filter cannot inline the parse or the type
    reads into each of its checks.  Further envelope columns are kept.

    The parsed document ends at the second generator.  Spark takes a VARIANT
    for 2 KB, so a projection that drops one makes the rows look forty times
    smaller than they are, and joins then broadcast whole feeds.
    """
    parsed = envelopes.select(
        *envelopes.columns,
        F.explode(F.array(parse_body(body_text(F.col("value"))))).alias("_doc"),
    )
    doc = F.col("_doc")
    typed = parsed.select(
        *envelopes.columns,
        F.explode(F.array(F.struct(
            field_kinds(doc, kind).alias("kinds"),
            is_one_value(doc, body_text(F.col("value"))).alias("one_value"),
            typed_fields(doc, kind).alias("fields"),
        ))).alias("_read"),
    )
    return typed.select(
        *envelopes.columns,
        reject_reason(F.col("value"), F.col("_read.one_value"), kind, F.col("_read.kinds")).alias("reason"),
        "_read.fields.*",
    )


def _fail_on_reject(kind: EventKind) -> Column:
    return F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit(f"invalid {kind.feed} message "), F.col("message_id"),
                               F.lit(": "), F.col("reason"))),
    )


def parse_events(envelopes: DataFrame, kind: EventKind, *, distinct: bool = True,
                 strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed valid events of one feed: ``message_id, publish_time``, the body fields and the envelope columns ``keep``.

    ``distinct`` keeps one row per ``message_id``; callers whose result cannot
    change under exact copies may skip that shuffle.  ``strict`` fails the job
    on the first invalid message instead of dropping it.
    """
    annotated = annotate_messages(envelopes, kind)
    if strict:
        annotated = annotated.withColumn("reason", F.coalesce(_fail_on_reject(kind), F.col("reason")))
    valid = annotated.filter(F.col("reason").isNull()).select(*kind.parsed_columns, *keep)
    # Copies of a message are whole-row copies, so a plain distinct (a hash
    # aggregate on the row) keeps one per message_id.
    return valid.distinct() if distinct else valid


def parse_clicks(envelopes: DataFrame, **kw) -> DataFrame:
    return parse_events(envelopes, CLICK, **kw)


def parse_checkouts(envelopes: DataFrame, **kw) -> DataFrame:
    return parse_events(envelopes, CHECKOUT, **kw)


def reject_messages(envelopes: DataFrame, kind: EventKind, *, strict: bool = False) -> DataFrame:
    """Quarantine rows ``feed, message_id, publish_time, value, reason``, one per message.

    ``strict`` raises on the first invalid message instead of returning it.
    """
    annotated = annotate_messages(envelopes, kind)
    rejects = annotated.filter(F.col("reason").isNotNull())
    if strict:
        rejects = rejects.withColumn("reason", F.coalesce(_fail_on_reject(kind), F.col("reason")))
    return rejects.select(
        F.lit(kind.feed).alias("feed"), "message_id", "publish_time", "value", "reason"
    ).distinct()


def message_status(envelopes: DataFrame, kind: EventKind) -> DataFrame:
    """One row per distinct message: ``feed, message_id, publish_time, status``.

    ``status`` is 'valid' or the reject reason.  Only the small status columns
    are shuffled for the de-duplication, never the message bodies.
    """
    annotated = annotate_messages(envelopes, kind)
    return annotated.select(
        F.lit(kind.feed).alias("feed"),
        "message_id",
        "publish_time",
        F.coalesce(F.col("reason"), F.lit("valid")).alias("status"),
        F.col(kind.id_field).alias("event_id"),
    ).distinct()
