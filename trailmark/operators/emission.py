"""How long after its last event a session's result can be emitted, for several watermark delays.

The watermark at a time is the smaller of both feeds' latest publish times,
less the delay.  So it reaches a value once both feeds have had an event at or
after that value plus the delay: the closing time is the later of two "next
event" look-ups, made for all sessions at once in balanced ranges of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.functions.timeparts import utc_date
from trailmark.operators.sequences import last_seen
from trailmark.operators.sessions import MICROS, SessionSpec, session_rollup

DELAYS = (0, 300, 3600, 86400)


def emission_delays(events: DataFrame, delays: tuple[int, ...] = DELAYS, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """(last, delay_s, sessions, closes): sessions by their last event's time, and when they close, both in microseconds."""
    last = F.unix_micros("last_event_time").alias("last")
    ends = session_rollup(events, spec, [], []).groupBy(last).agg(F.count(F.lit(1)).alias("sessions"))
    asked = (ends.withColumn("delay_s", F.explode(F.array(*[F.lit(d).cast("bigint") for d in delays])))
             .withColumn("at", F.col("last") + spec.gap_micros + F.col("delay_s") * MICROS))
    feeds = events.select("event_type", F.unix_micros(spec.time_col).alias("at")).distinct().withColumn("seen", F.col("at"))
    both = asked.withColumn("event_type", F.explode(F.array(F.lit("click"), F.lit("checkout"))))
    # Backwards in time the next event is the last one seen; an event at the very instant counts.
    rows = last_seen(feeds.unionByName(both, allowMissingColumns=True), "event_type", [-F.col("at"), F.col("seen").isNull()], "seen", "next")
    return (rows.filter("last is not null").groupBy("last", "delay_s", "sessions")
            .agg(F.when(F.count("next") == 2, F.max("next")).alias("closes")))


def session_emission_delay(events: DataFrame, delays: tuple[int, ...] = DELAYS, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Per UTC day of the last event and watermark delay: sessions, those never closed, and median, 95 % and largest emission delay in ms."""
    day = utc_date(F.timestamp_micros("last"))
    wait = F.floor((F.col("closes") - F.col("last")) / 1000)
    counts = emission_delays(events, delays, spec).groupBy(day.alias("day"), "delay_s", wait.alias("ms")).agg(F.sum("sessions").alias("n"))
    group = Window.partitionBy("day", "delay_s", F.col("ms").isNull())
    ranked = counts.withColumns({"upto": F.sum("n").over(group.orderBy("ms")), "closed": F.sum("n").over(group)})
    share = lambda percent: F.min(F.when(F.col("ms").isNotNull() & (100 * F.col("upto") >= percent * F.col("closed")), F.col("ms")))
    return ranked.groupBy("day", "delay_s").agg(
        F.sum("n").alias("sessions"), F.coalesce(F.sum(F.when(F.col("ms").isNull(), F.col("n"))), F.lit(0)).alias("still_open"),
        share(50).alias("p50_ms"), share(95).alias("p95_ms"), F.max("ms").alias("max_ms"))
