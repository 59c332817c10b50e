"""Session-level views of the event table: co-groups, first events, one-sided sessions.

All of them run on the chunked session rollup of ``operators.sessions``, so
their per-event work is one partially combined aggregate and the per-key
ordering only ever touches chunk rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.attribution import earliest_of, with_user_names
from trailmark.operators.sessions import SessionSpec, session_rollup, sessionize


def _is(event_type: str):
    return F.col("event_type") == event_type


def sessionized_events(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """One row per event with its session's start and end."""
    return sessionize(events, spec).select(
        "event_type", "message_id", "event_id", "user_id", "product_id", "publish_time",
        "datetime_occured", "session_start", "session_end")


def session_cogroup(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """One row per session with counts and sorted distinct id lists of each side.

    ``events`` must hold one row per message, so counts are message counts.
    """
    chunk_aggs = [
        F.count(F.when(_is("click"), True)).alias("_nc"),
        F.count(F.when(_is("checkout"), True)).alias("_nk"),
        F.collect_set(F.when(_is("click"), F.col("event_id"))).alias("_ci"),
        F.collect_set(F.when(_is("checkout"), F.col("event_id"))).alias("_ki"),
    ]
    session_aggs = [
        F.sum("_nc").alias("click_count"),
        F.sum("_nk").alias("checkout_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ci")))).alias("click_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ki")))).alias("checkout_ids"),
    ]
    return session_rollup(events, spec, chunk_aggs, session_aggs).select(
        *spec.keys, "session_start", "session_end", "click_count", "checkout_count",
        "click_ids", "checkout_ids")


def session_summary(events: DataFrame, spec: SessionSpec = SessionSpec(),
                    extras: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: message counts per side, first click and checkout, duration.

    ``first_click`` / ``first_checkout`` are ``(t, id)`` structs, NULL when a
    side is absent.  ``extras`` names click fields to carry with the first
    click (e.g. ``user_agent``), read from the same earliest click.
    """
    click_stamp = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"),
                           *[F.col(e) for e in extras])
    chunk_aggs = [
        F.count(F.when(_is("click"), True)).alias("_nc"),
        F.count(F.when(_is("checkout"), True)).alias("_nk"),
        F.min(F.when(_is("click"), click_stamp)).alias("_fc"),
        earliest_of("checkout").alias("_fk"),
    ]
    session_aggs = [
        F.sum("_nc").alias("click_count"),
        F.sum("_nk").alias("checkout_count"),
        F.min("_fc").alias("first_click"),
        F.min("_fk").alias("first_checkout"),
    ]
    return session_rollup(events, spec, chunk_aggs, session_aggs)


def session_first_events(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Earliest click and earliest checkout of every session, NULL for a missing side."""
    s = session_summary(events, spec)
    return s.select(
        *spec.keys, "session_start",
        F.col("first_click.id").alias("first_click_id"), F.col("first_click.t").alias("first_click_time"),
        F.col("first_checkout.id").alias("first_checkout_id"),
        F.col("first_checkout.t").alias("first_checkout_time"))


def click_only_sessions(events: DataFrame, users: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Sessions with clicks and no checkout, with the earliest click and the user's name."""
    s = session_summary(events, spec).filter((F.col("click_count") > 0) & (F.col("checkout_count") == 0))
    rows = s.select(*spec.keys, "session_start", "session_end", "click_count",
                    F.col("first_click.id").alias("first_click_id"))
    return with_user_names(rows, users).select(
        *spec.keys, "session_start", "session_end", "click_count", "first_click_id", "user_name")


def checkout_only_sessions(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Sessions with checkouts and no click: counts, earliest checkout and the amount.

    ``events`` must carry ``amount``.  The amount sums one value per distinct
    checkout id of the session.
    """
    keys = [*spec.keys, "session_start"]
    members = sessionize(events, spec).filter(_is("checkout"))
    # Retries repeat a checkout's body, so (session, id, amount) rows of one checkout are equal.
    amounts = (members.select(*keys, "event_id", "amount")
               .distinct()
               .groupBy(*keys).agg(F.sum("amount").alias("amount")))
    s = session_summary(events, spec).filter((F.col("click_count") == 0) & (F.col("checkout_count") > 0))
    return s.join(amounts.hint("merge"), keys, "left").select(
        *keys, F.col("checkout_count"), F.col("first_checkout.id").alias("first_checkout_id"),
        F.col("first_checkout.t").alias("first_checkout_time"), "amount")
