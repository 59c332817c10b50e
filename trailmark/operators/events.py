"""Valid clicks and checkouts as one event table.

Both feeds share the columns ``event_type, message_id, event_id, user_id,
product_id, publish_time, datetime_occured``; callers can carry extra body
fields (amount, url, user agent, ip address) through ``extras``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.parse import parse_events
from trailmark.schemas import CHECKOUT, CLICK, EventKind
from trailmark.sources.tables import read_envelopes

# Body fields that may ride along with an event, by feed; NULL where a feed lacks one.
EXTRA_SOURCES = {
    "amount": {"checkout": "total_amount"},
    "price": {"click": "price"},
    "url": {"click": "url"},
    "user_agent": {"click": "user_agent", "checkout": "user_agent"},
    "ip_address": {"click": "ip_address", "checkout": "ip_address"},
}
EXTRA_TYPES = {"amount": "double", "price": "double"}


def as_events(parsed: DataFrame, kind: EventKind, extras: tuple[str, ...] = ()) -> DataFrame:
    cols = [
        F.lit(kind.feed).alias("event_type"),
        F.col("message_id"),
        F.col(kind.id_field).alias("event_id"),
        F.col("user_id"),
        F.col("product_id"),
        F.col("publish_time"),
        F.col("datetime_occured"),
    ]
    for name in extras:
        src = EXTRA_SOURCES[name].get(kind.feed)
        cols.append((F.col(src) if src else F.lit(None)).cast(EXTRA_TYPES.get(name, "string")).alias(name))
    return parsed.select(*cols)


def feed_events(clicks: DataFrame, checkouts: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Union of parsed clicks and checkouts in the common event layout."""
    return as_events(clicks, CLICK, extras).unionByName(as_events(checkouts, CHECKOUT, extras))


def load_events(spark: SparkSession, base_dir: str, *, extras: tuple[str, ...] = (),
                distinct: bool = True) -> DataFrame:
    """Valid events of both feeds read from ``base_dir``.

    ``distinct`` keeps one row per message; the session attributions, whose
    answer does not change under exact copies, skip that shuffle.
    """
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK, distinct=False)
    checkouts = parse_events(read_envelopes(spark, base_dir, "checkout"), CHECKOUT, distinct=False)
    events = feed_events(clicks, checkouts, extras)
    # Copies are found after the choice of columns, so that unused body fields are never shuffled.
    return events.distinct() if distinct else events


def first_copies(parsed: DataFrame, id_field: str) -> DataFrame:
    """One row per event id, from its earliest-published copy (ties: smaller message_id).

    Retries of one event share its id.  The copy is chosen with
    ``min(struct(publish_time, message_id, ...))``, which Spark combines within
    each task before the shuffle, so a very large group of copies never
    lands whole in one task.
    """
    rest = [c for c in parsed.columns if c not in (id_field, "publish_time", "message_id")]
    first = F.min(F.struct("publish_time", "message_id", *rest)).alias("_r")
    return parsed.groupBy(id_field).agg(first).select(id_field, "_r.*").select(*parsed.columns)
