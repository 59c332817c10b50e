"""Inactivity sessions per key, computed without sorting a key's events in one task.

A session of a key ends when the next event comes ``gap`` or more after the
previous one.  The naive plan sorts every key's events in one task, which
stalls when one key holds a large share of all events.  Instead time is cut
into epoch-aligned chunks no longer than the gap: two events of one chunk are
less than a gap apart, so a chunk always lies inside one session.

1. ``chunk_rollup`` aggregates events per (key, chunk), with map-side partial
   aggregation, so a hot key is split across chunks and pre-combined before
   the shuffle.
2. ``link_chunks`` orders the chunk rows of each key (at most one per chunk
   of the time span) and starts a session wherever the gap from the previous
   chunk's last event to this chunk's first event is at least ``gap``.
3. Session aggregates merge chunk aggregates; per-event results join the
   chunk-to-session map back on (key, chunk).

Session times follow the time column: ``session_start`` is the first event's
time and ``session_end`` the last event's time plus the gap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.schemas import SESSION_GAP_SECONDS

MICROS = 1_000_000


@dataclass(frozen=True)
class SessionSpec:
    """Keys, time column and gap of a sessionization.

    ``chunk_seconds`` defaults to the gap; any length up to the gap gives the
    same sessions, and a shorter one spreads a dense key over more tasks.
    """

    keys: tuple[str, ...] = ("user_id", "product_id")
    time_col: str = "publish_time"
    gap_seconds: float = SESSION_GAP_SECONDS
    chunk_seconds: float | None = None

    @property
    def gap_micros(self) -> int:
        return int(round(self.gap_seconds * MICROS))

    @property
    def chunk_micros(self) -> int:
        chunk = self.gap_micros if self.chunk_seconds is None else int(round(self.chunk_seconds * MICROS))
        if chunk <= 0 or chunk > self.gap_micros:
            raise ValueError("chunk length must be positive and at most the session gap")
        return chunk


def chunk_of(spec: SessionSpec) -> Column:
    """Epoch-aligned chunk number of each event (floor division, exact in integers)."""
    micros = F.unix_micros(F.col(spec.time_col))
    size = F.lit(spec.chunk_micros)
    return ((micros - F.pmod(micros, size)) / size).cast("long")


def chunk_rollup(events: DataFrame, spec: SessionSpec, *aggs: Column) -> DataFrame:
    """Per (key, chunk): first and last event time plus the given aggregates."""
    t = F.col(spec.time_col)
    return (events.withColumn("_chunk", chunk_of(spec))
            .groupBy(*spec.keys, "_chunk")
            .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), *aggs))


def link_chunks(chunks: DataFrame, spec: SessionSpec) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to every chunk row."""
    by_key = Window.partitionBy(*spec.keys).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_key)
    opens = prev_last.isNull() | (F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) >= spec.gap_micros)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.last(F.when(F.col("_opens"), F.col("_first")), ignorenulls=True).over(running)
    session = Window.partitionBy(*spec.keys, "session_start")
    last_event = F.max("_last").over(session)
    return (chunks.withColumn("_opens", opens)
            .withColumn("session_start", start)
            .withColumn("session_end", F.timestamp_micros(F.unix_micros(last_event) + F.lit(spec.gap_micros)))
            .drop("_opens"))


def session_rollup(events: DataFrame, spec: SessionSpec, chunk_aggs: list[Column],
                   session_aggs: list[Column]) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` and ``session_aggs``.

    ``chunk_aggs`` aggregate events within a chunk; ``session_aggs`` merge
    those chunk columns (sum of counts, min of minima, and so on).  The
    session ``_first`` and ``_last`` event times are always available to them.
    """
    linked = link_chunks(chunk_rollup(events, spec, *chunk_aggs), spec)
    return linked.groupBy(*spec.keys, "session_start", "session_end").agg(
        F.min("_first").alias("first_event_time"), F.max("_last").alias("last_event_time"), *session_aggs)


def sessionize(events: DataFrame, spec: SessionSpec) -> DataFrame:
    """Every event with its ``session_start`` and ``session_end``.

    Both reads of the events (the chunk rollup and the join back) start from
    one DataFrame whose keys and chunk are filtered non-null up front.  The
    join would otherwise infer those filters on one branch only, the branches
    would differ, and Spark could not reuse one parse and shuffle for both.

    The join is a merge join, here and wherever parts of the feeds meet: both
    sides grow with the feeds, and Spark's estimate, by the size of compressed
    files, would have it collect one of them on the driver.
    """
    with_chunk = events.withColumn("_chunk", chunk_of(spec))
    for c in (*spec.keys, "_chunk"):
        with_chunk = with_chunk.filter(F.col(c).isNotNull())
    t = F.col(spec.time_col)
    chunks = with_chunk.groupBy(*spec.keys, "_chunk").agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    sessions = link_chunks(chunks, spec).select(*spec.keys, "_chunk", "session_start", "session_end")
    return with_chunk.join(sessions.hint("merge"), [*spec.keys, "_chunk"], "inner").drop("_chunk")
