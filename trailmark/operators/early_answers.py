"""What an early-firing stream would have answered, replayed from stored events.

A session's first event starts a timer.  When it runs out the session fires on
all events published before that instant, and the next event, at that instant
or later, starts the next timer.  So each timer depends on the one before, and
one busy session can hold most events of a feed.

The chain is cut all the same.  Events lie in balanced ranges of (session,
time).  An event that follows a quiet spell of one timer length starts a timer
whatever came before; only a range without such an event, part of one dense
burst, needs to know the timer that was running at its beginning.  Every range
first reports where each possible beginning would leave the timer at its end.
Following these reports, one row for each range, gives all beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from trailmark.operators.attribution import earliest_of
from trailmark.operators.sessions import MICROS, SessionSpec, sessionize

LONG_AGO = -(1 << 62)


def timer_starts(times: np.ndarray, opens: np.ndarray, length: int, running: int = LONG_AGO) -> np.ndarray:
    """For each event, when the timer that covers it started.

    Events are in order; ``opens`` marks those at their session's start.
    ``running`` is the start of the timer that may still run at the first event.
    """
    started = np.full(len(times), running, dtype=np.int64)
    if not len(times):
        return started
    fresh = opens.copy()
    fresh[1:] |= times[1:] - times[:-1] >= length
    fresh[0] |= times[0] - running >= length
    run = np.cumsum(fresh)
    # All runs of events advance together, each by one timer a round: laid end to end, no timer reaches the next run.
    steps = np.where(fresh, length + 1, np.diff(times, prepend=running))
    steps[0] = 0 if fresh[0] else times[0] - running
    place = np.cumsum(steps)
    at = np.flatnonzero(fresh)
    if not fresh[0]:
        at = np.union1d(at, np.searchsorted(place, length))
        at = at[at < len(times)]
    starts = [at]
    while len(at):
        ahead = np.searchsorted(place, place[at] + length)
        at = ahead[(ahead < len(times)) & (run[np.minimum(ahead, len(times) - 1)] == run[at])]
        starts.append(at)
    at = np.unique(np.concatenate(starts))
    owner = np.searchsorted(at, np.arange(len(times)), side="right") - 1
    started[owner >= 0] = times[at[owner[owner >= 0]]]
    return started


def last_starts(times: np.ndarray, opens: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """How the timer running at the end of a range depends on the one running at its beginning.

    Returns (latest, last): a timer started at ``latest[k]`` or before, but
    after ``latest[k - 1]``, leads to the timer started at ``last[k]``.  One
    started after all of ``latest`` still runs at the end.
    """
    fresh = opens.copy()
    fresh[1:] |= times[1:] - times[:-1] >= length
    if fresh.any():
        return [-LONG_AGO], [int(timer_starts(times, opens, length)[-1])]
    # One dense burst: the first event after the running timer starts the chain.
    ahead = np.searchsorted(times, times + length)
    entries = np.arange(min(ahead[0] + 1, len(times)))
    end = np.where(ahead < len(times), ahead, np.arange(len(times)))
    while (end[end] != end).any():
        end = end[end]
    last = times[end[entries]]
    keep = np.append(last[1:] != last[:-1], True)
    latest, last = (times[entries][keep] - length).tolist(), last[keep].tolist()
    return latest, last


def _columns(batches: Iterator[pa.RecordBatch]) -> tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]:
    kept = [b for b in batches if b.num_rows]
    join = lambda name, kind: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in kept]).astype(kind) if kept else np.zeros(0, kind)
    return kept, join("_at", np.int64), join("_opens", bool)


def with_timers(members: DataFrame, spec: SessionSpec, timer_micros: int) -> DataFrame:
    """Events of sessions with ``timer``: when, in microseconds, the timer that covers the event started."""
    spark = members.sparkSession
    at = F.unix_micros(spec.time_col)
    order = [F.xxhash64(*spec.keys), *map(F.col, spec.keys), F.col("_at")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (members.withColumns({"_at": at, "_opens": at == F.unix_micros("session_start")})
            .repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id()).checkpoint())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, times, opens = _columns(batches)
        if kept:
            latest, last = last_starts(times, opens, timer_micros)
            yield pa.RecordBatch.from_pylist([{"range": kept[0].column("_range")[0].as_py(), "latest": latest, "last": last}])

    reports = rows.select("_at", "_opens", "_range").mapInArrow(report, "range bigint, latest array<bigint>, last array<bigint>").collect()
    running, begins = LONG_AGO, {}
    for r in sorted(reports):
        begins[r["range"]] = running
        running = [*r["last"], running][np.searchsorted(r["latest"], running)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, times, opens = _columns(batches)
        if kept:
            started, low = timer_starts(times, opens, timer_micros, begins[kept[0].column("_range")[0].as_py()]), 0
            for batch in kept:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(started[low:low + batch.num_rows])], [*batch.schema.names, "timer"])
                low += batch.num_rows

    schema = StructType([*rows.schema, StructField("timer", LongType())])
    return rows.mapInArrow(assign, schema).drop("_at", "_opens", "_range")


def early_answer_revisions(events: DataFrame, timer_seconds: float = 5.0, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """One row for each session that ever gives an early answer, with how often and until when it was revised.

    A firing gives a pane, the earliest checkout and earliest click so far, as
    soon as the session has both.  ``revisions`` counts the panes that differ
    from the one before, ``settled_time`` is the first pane that stays.
    """
    micros = int(round(timer_seconds * MICROS))
    keys = [*spec.keys, "session_start"]
    members = sessionize(events, spec).select(*keys, spec.time_col, "event_type", "event_id", "datetime_occured")
    firings = (with_timers(members, spec, micros).groupBy(*keys, "timer")
               .agg(earliest_of("click").alias("click"), earliest_of("checkout").alias("checkout")))
    in_order = Window.partitionBy(*keys).orderBy("timer")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    panes = (firings.withColumns({"click": F.min("click").over(so_far), "checkout": F.min("checkout").over(so_far)})
             .filter("click is not null and checkout is not null")
             .select(*keys, F.timestamp_micros(F.col("timer") + micros).alias("fired"), F.struct("checkout.id", F.col("click.id").alias("click_id")).alias("answer"), "timer"))
    panes = panes.withColumn("before", F.lag("answer").over(in_order)).withColumn("revised", F.col("before").isNotNull() & (F.col("answer") != F.col("before")))
    first, last = F.min(F.struct("fired", "answer")), F.max(F.struct("fired", "answer"))
    return (panes.groupBy(*keys).agg(F.count(F.lit(1)).alias("panes"), F.count_if("revised").alias("revisions"), first.alias("first"), last.alias("last"),
                                     F.max(F.when(F.col("revised"), F.col("fired"))).alias("settled"))
            .select(*keys, "panes", "revisions", F.col("first.answer.id").alias("early_checkout_id"), F.col("first.answer.click_id").alias("early_click_id"),
                    F.col("first.fired").alias("first_pane_time"), F.col("last.answer.id").alias("checkout_id"),
                    F.col("last.answer.click_id").alias("click_id"), F.coalesce("settled", "first.fired").alias("settled_time")))
