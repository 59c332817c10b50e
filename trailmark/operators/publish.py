"""Serialise parsed events back into message envelopes, for replaying a table as a feed.

The body is one UTF-8 JSON object with every field under its wire name;
NULL fields are written as JSON null rather than dropped, ids and times as
JSON strings and amounts as JSON numbers.  Parsing the body again gives back
the same fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.schemas import EventKind


def to_messages(parsed: DataFrame, kind: EventKind) -> DataFrame:
    """``message_id, publish_time, value`` with the event fields encoded as JSON bytes."""
    body = F.to_json(F.struct(*[F.col(f) for f in kind.fields]), {"ignoreNullFields": "false"})
    return parsed.select("message_id", "publish_time", F.encode(body, "UTF-8").alias("value"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write envelopes to a Parquet folder in publish-time order, as a replayable feed."""
    messages.orderBy("publish_time", "message_id").write.mode("errorifexists").parquet(path)
