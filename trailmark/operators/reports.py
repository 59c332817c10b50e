"""Reports over sessions, attributions and raw events.

Inputs are the event tables of ``operators.events`` (one row per message
unless a report says otherwise) and the dimension tables.  Every report is
a grouping with partial aggregation; none orders a whole key's events in
one task except where the report itself is an ordering of one user's
clicks, which is split into time buckets first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.functions.text import device_class, traffic_source
from trailmark.functions.timeparts import (floor_time, iso_weekday, millis_between, payload_instant,
                                           utc_date, utc_hour, utc_week_start)
from trailmark.operators.attribution import with_user_names
from trailmark.operators.sequences import with_neighbours
from trailmark.operators.sessions import SessionSpec, chunk_rollup, link_chunks, session_rollup
from trailmark.schemas import ATTRIBUTION_COLUMNS


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---- attribution-based -----------------------------------------------------------------------

def attributed_sessions(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Attributed sessions with the chosen click's url/user agent and checkout's amount.

    ``events`` must carry ``amount``, ``url`` and ``user_agent``.  Columns:
    keys, session_start, checkout ``k`` and click ``c`` structs.
    """
    click = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"),
                     F.col("publish_time").alias("pt"), "url", "user_agent")
    checkout = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"),
                        F.col("publish_time").alias("pt"), "amount")
    s = session_rollup(events, spec,
                       chunk_aggs=[F.min(F.when(_is("click"), click)).alias("_c"),
                                   F.min(F.when(_is("checkout"), checkout)).alias("_k")],
                       session_aggs=[F.min("_c").alias("c"), F.min("_k").alias("k")])
    return s.filter(F.col("c").isNotNull() & F.col("k").isNotNull())


def attribution_with_product(attributed: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    rows = attributed.select(
        F.col("k.id").alias("checkout_id"), F.col("c.id").alias("click_id"), "user_id",
        F.col("k.t").alias("checkout_time"), F.col("c.t").alias("click_time"), "product_id")
    named = with_user_names(rows, users)
    catalog = products.select("product_id", F.col("name").alias("product_name"),
                              F.col("price").alias("list_price"))
    return named.join(catalog, "product_id", "left").select(
        *ATTRIBUTION_COLUMNS, "product_id", "product_name", "list_price")


def click_to_checkout_latency(attributed: DataFrame) -> DataFrame:
    latency = millis_between(payload_instant(F.col("k.t")), payload_instant(F.col("c.t")))
    return attributed.select(
        F.col("k.id").alias("checkout_id"), F.col("c.id").alias("click_id"), "user_id", "product_id",
        latency.alias("latency_ms"), (latency < 0).alias("click_after_checkout"))


def attributed_revenue_by_product(attributed: DataFrame, products: DataFrame) -> DataFrame:
    per_product = attributed.groupBy("product_id").agg(
        F.count("*").alias("attributed_checkouts"), F.sum("k.amount").alias("revenue"))
    return per_product.join(products.select("product_id", F.col("name").alias("product_name")),
                            "product_id", "left").select(
        "product_id", "product_name", "attributed_checkouts", "revenue")


def revenue_by_traffic_source(attributed: DataFrame) -> DataFrame:
    per_source = attributed.groupBy(traffic_source(F.col("c.url")).alias("source")).agg(
        F.count("*").alias("attributed_checkouts"), F.sum("k.amount").alias("revenue"))
    total = attributed.select(F.count("*")).scalar()
    return per_source.select("source", "attributed_checkouts", "revenue",
                             _ratio(F.col("attributed_checkouts"), total).alias("share"))


# ---- session-based ---------------------------------------------------------------------------

def _converts() -> Column:
    return (F.col("click_count") > 0) & (F.col("checkout_count") > 0)


def conversion_rate_by_product(sessions: DataFrame, products: DataFrame) -> DataFrame:
    """``sessions`` from ``session_summary``."""
    per_product = (sessions.filter(F.col("click_count") > 0).groupBy("product_id")
                   .agg(F.count("*").alias("click_sessions"), F.count(F.when(_converts(), True)).alias("converted")))
    return per_product.join(products.select("product_id", F.col("name").alias("product_name")),
                            "product_id", "left").select(
        "product_id", "product_name", "click_sessions", "converted",
        _ratio(F.col("converted"), F.col("click_sessions")).alias("rate"))


def daily_conversion_funnel(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("sessions"),
        F.count(F.when(F.col("click_count") > 0, True)).alias("click_sessions"),
        F.count(F.when(F.col("checkout_count") > 0, True)).alias("checkout_sessions"),
        F.count(F.when(_converts(), True)).alias("converted"),
        F.count_distinct("user_id").alias("users"),
        F.sum("click_count").alias("clicks"),
        F.sum("checkout_count").alias("checkouts"),
    )


def device_conversion_breakdown(sessions: DataFrame) -> DataFrame:
    """``sessions`` from ``session_summary(..., extras=("user_agent",))``."""
    return (sessions.filter(F.col("click_count") > 0)
            .groupBy(device_class(F.col("first_click.user_agent")).alias("device"))
            .agg(F.count("*").alias("click_sessions"), F.count(F.when(_converts(), True)).alias("converted"))
            .withColumn("rate", _ratio(F.col("converted"), F.col("click_sessions"))))


def session_length_stats(sessions: DataFrame) -> DataFrame:
    duration = (F.unix_micros(F.col("last_event_time")) - F.unix_micros(F.col("first_event_time"))) / F.lit(1e6)
    events = F.col("click_count") + F.col("checkout_count")
    return sessions.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("sessions"),
        F.avg(events.cast("double")).alias("avg_events"),
        F.avg(duration).alias("avg_duration_s"),
        F.max(duration).alias("max_duration_s"),
    )


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.count(F.when(_converts(), True)).alias("converted"),
        F.count_distinct("product_id").alias("products"),
        F.min("first_event_time").alias("first_seen"),
        F.max("last_event_time").alias("last_seen"),
    )


# ---- event-based -----------------------------------------------------------------------------

def hourly_activity_profile(events: DataFrame) -> DataFrame:
    t = F.col("publish_time")
    return events.groupBy(iso_weekday(t).alias("weekday"), utc_hour(t).alias("hour")).agg(
        F.count(F.when(_is("click"), True)).alias("clicks"),
        F.count(F.when(_is("checkout"), True)).alias("checkouts"),
        F.count_distinct("user_id").alias("users"),
    )


def repeat_buyers(checkouts: DataFrame) -> DataFrame:
    """``checkouts``: one row per checkout id (earliest copy) with ``total_amount``."""
    day = utc_date(F.col("publish_time"))
    return (checkouts.groupBy("user_id").agg(
        F.count_distinct(day).alias("days"), F.count("*").alias("checkouts"),
        F.sum("total_amount").alias("spent"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .filter(F.col("days") >= 2))


def rfm_user_scores(checkouts: DataFrame) -> DataFrame:
    """``checkouts``: one row per checkout id (earliest copy) with ``total_amount``."""
    per_user = checkouts.groupBy("user_id").agg(
        F.max(utc_date(F.col("publish_time"))).alias("_last_day"), F.count("*").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("monetary"))
    # One value for the whole table, evaluated once as a scalar subquery.
    latest_day = checkouts.select(F.max(utc_date(F.col("publish_time")))).scalar()
    return per_user.select("user_id", F.datediff(latest_day, F.col("_last_day")).cast("int").alias("recency_days"),
                           "frequency", "monetary")


def weekly_cohort_retention(clicks: DataFrame) -> DataFrame:
    """``clicks``: valid click messages with ``user_id`` and ``publish_time``."""
    weeks = clicks.select("user_id", utc_week_start(F.col("publish_time")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
                      "user_id")
              .groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active",
        _ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def top_products_daily(clicks: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """``clicks``: one row per click id (earliest copy)."""
    counts = clicks.groupBy(utc_date(F.col("publish_time")).alias("day"), "product_id").agg(
        F.count("*").alias("clicks"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("clicks").desc(), F.col("product_id"))).cast("int"))
    return (ranked.filter(F.col("rank") <= top)
            .join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
            .select("day", "rank", "product_id", "clicks", "product_name"))


def price_discrepancy_report(clicks: DataFrame, products: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """``clicks``: one row per click id (earliest copy) with ``price``."""
    listed = products.filter(F.col("price").isNotNull()).select("product_id", F.col("price").alias("list_price"))
    counted = clicks.filter(F.col("price").isNotNull()).join(listed, "product_id", "inner")
    off = F.abs(F.col("price") - F.col("list_price")) > F.lit(tolerance) * F.col("list_price")
    return counted.groupBy("product_id", "list_price").agg(
        F.count("*").alias("clicks"), F.count(F.when(off, True)).alias("off_clicks"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def unknown_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    return (events.join(users.select("user_id"), "user_id", "left_anti")
            .groupBy("user_id").agg(
                F.count(F.when(_is("click"), True)).alias("clicks"),
                F.count(F.when(_is("checkout"), True)).alias("checkouts"),
                F.min("publish_time").alias("first_seen")))


def unknown_product_events(events: DataFrame, products: DataFrame) -> DataFrame:
    return (events.join(products.select("product_id"), "product_id", "left_anti")
            .groupBy("product_id").agg(
                F.count(F.when(_is("click"), True)).alias("clicks"),
                F.count(F.when(_is("checkout"), True)).alias("checkouts"),
                F.count_distinct("user_id").alias("users"),
                F.min("publish_time").alias("first_seen")))


def high_velocity_users(clicks: DataFrame, threshold: int = 60) -> DataFrame:
    """``clicks``: one row per click id (earliest copy)."""
    return (clicks.groupBy("user_id", floor_time(F.col("publish_time"), 3600).alias("hour_start"))
            .agg(F.count("*").alias("clicks"), F.count_distinct("product_id").alias("products"))
            .filter(F.col("clicks") >= threshold))


def duplicate_message_report(envelopes: DataFrame, status: DataFrame, feed: str) -> DataFrame:
    """Per UTC day of one feed: envelope rows, distinct messages, redeliveries and retries.

    ``status`` is ``message_status`` of the same feed (one row per message).
    A retry is a valid message whose event id was already published under
    an earlier (publish_time, message_id).
    """
    raw = envelopes.groupBy(utc_date(F.col("publish_time")).alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("message_id").alias("messages"))
    valid = status.filter(F.col("status") == "valid")
    firsts = valid.groupBy("event_id").agg(F.min(F.struct("publish_time", "message_id")).alias("_first"))
    retries = (valid.join(firsts, "event_id")
               .filter(F.col("message_id") != F.col("_first.message_id"))
               .groupBy(utc_date(F.col("publish_time")).alias("day")).agg(F.count("*").alias("retried")))
    return (raw.join(retries, "day", "left")
            .select(F.lit(feed).alias("feed"), "day", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("redelivered"),
                    F.coalesce(F.col("retried"), F.lit(0)).cast("long").alias("retried")))


def feed_quality_daily(status: DataFrame) -> DataFrame:
    """``status``: ``message_status`` rows of one or more feeds."""
    counts = status.groupBy("feed", utc_date(F.col("publish_time")).alias("day"), "status").agg(
        F.count("*").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("feed", "day"))
    return counts.withColumn("share", _ratio(F.col("messages"), total))


def user_product_key_collisions(events: DataFrame) -> DataFrame:
    """Pairs of distinct (user, product) keys whose concatenation is the same text."""
    keys = (events.groupBy("user_id", "product_id").agg(F.count("*").alias("_n"))
            .withColumn("legacy_key", F.concat("user_id", "product_id")))
    a = keys.select("legacy_key", F.col("user_id").alias("user_a"), F.col("product_id").alias("product_a"),
                    F.col("_n").alias("_na"))
    b = keys.select("legacy_key", F.col("user_id").alias("user_b"), F.col("product_id").alias("product_b"),
                    F.col("_n").alias("_nb"))
    return (a.join(b, "legacy_key").filter(F.col("user_a") < F.col("user_b"))
            .select("legacy_key", "user_a", "product_a", "user_b", "product_b",
                    (F.col("_na") + F.col("_nb")).alias("events")))


def product_pair_affinity(checkouts: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Unordered product pairs bought by one user on one UTC day in at least ``min_baskets`` baskets.

    ``checkouts``: one row per checkout id (earliest copy).
    """
    baskets = checkouts.select("user_id", utc_date(F.col("publish_time")).alias("day"), "product_id").distinct()
    # A pair shares at most the baskets of its rarer product, so products in fewer than
    # ``min_baskets`` baskets cannot be part of any reported pair; dropping them before the
    # self-join keeps the pairs of large baskets to products that can still qualify.
    frequent = (baskets.groupBy("product_id").agg(F.count("*").alias("n"))
                .filter(F.col("n") >= min_baskets).select("product_id"))
    baskets = baskets.join(frequent, "product_id", "left_semi")
    a = baskets.select("user_id", "day", F.col("product_id").alias("product_a"))
    b = baskets.select("user_id", "day", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["user_id", "day"]).filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b")
            .agg(F.count("*").alias("baskets"), F.count_distinct("user_id").alias("users"))
            .filter(F.col("baskets") >= min_baskets))


def product_transition_counts(clicks: DataFrame) -> DataFrame:
    """Moves between different products on consecutive clicks of a user.

    Clicks (one per click id) are ordered per user by ``datetime_occured``
    text, then ``click_id``; each click's predecessor comes from
    ``operators.sequences``, so a very busy user is spread over balanced
    range partitions instead of being ordered in one task.
    """
    c = clicks.select("user_id", "product_id", "click_id", "datetime_occured")
    ordered = with_neighbours(c, "user_id", [F.col("datetime_occured"), F.col("click_id")], ["product_id"], "prev")
    moves = (ordered.filter(F.col("_prev_exists") & (F.col("_prev_product_id") != F.col("product_id")))
             .select("user_id", F.col("_prev_product_id").alias("from_product"), F.col("product_id").alias("to_product")))
    return moves.groupBy("from_product", "to_product").agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users"))


def payload_time_late_events(events: DataFrame, delay_seconds: float = 3600.0,
                             partitions: int | None = None) -> DataFrame:
    """Events whose payload time trails the highest payload time seen before them by more than the delay.

    Arrival order is ``publish_time``, then ``message_id``, then feed
    (checkout before click); it is a total order, so the running maximum is
    a parallel prefix scan: the events are range-partitioned on that order
    (Spark samples the boundaries, so parts are even however bursty the
    feed), the parts are pinned with a checkpoint, each part's maximum is
    prefixed over the small table of parts, and a running maximum runs
    inside each part.
    """
    order = ["publish_time", "message_id", "_feed_order"]
    e = events.select("event_type", "message_id", "event_id", "publish_time", "datetime_occured",
                      F.unix_micros(payload_instant(F.col("datetime_occured"))).alias("_p"),
                      F.when(_is("checkout"), 0).otherwise(1).alias("_feed_order"))
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (e.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
             .checkpoint())
    per_part = parts.groupBy("_part").agg(F.max("_p").alias("_part_max"))
    prior = per_part.select(
        "_part", F.max("_part_max").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    arrival = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = (parts.withColumn("_within", F.max("_p").over(arrival))
            .join(prior, "_part", "left")
            .withColumn("_m", F.greatest("_within", "_before")))
    late = seen.filter(F.col("_p") < F.col("_m") - F.lit(int(delay_seconds * 1_000_000)))
    lateness = F.col("_m") - F.col("_p")
    return late.select("event_type", "message_id", "event_id", "publish_time", "datetime_occured",
                       F.when(lateness >= 0, F.floor(lateness / 1000)).otherwise(F.ceil(lateness / 1000))
                       .cast("long").alias("lateness_ms"))


def gap_sensitivity(events: DataFrame, gaps: tuple[float, ...] = (900, 3600, 14400, 86400),
                    keys: tuple[str, ...] = ("user_id", "product_id")) -> DataFrame:
    """Sessions, attributed sessions and attributed revenue for several session gaps.

    ``events`` must carry ``amount``.  Chunks no longer than the smallest gap
    lie inside one session for every gap, so the events are rolled up into
    chunks once and only the chunk table is re-linked per gap.
    """
    smallest = min(gaps)
    base = SessionSpec(keys=keys, gap_seconds=smallest)
    click = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"))
    checkout = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"), "amount")
    chunks = chunk_rollup(events, base, F.min(F.when(_is("click"), click)).alias("_c"),
                          F.min(F.when(_is("checkout"), checkout)).alias("_k"))
    out = None
    for gap in gaps:
        spec = SessionSpec(keys=keys, gap_seconds=gap, chunk_seconds=smallest)
        sessions = (link_chunks(chunks, spec).groupBy(*keys, "session_start")
                    .agg(F.min("_c").alias("c"), F.min("_k").alias("k")))
        attributed = F.col("c").isNotNull() & F.col("k").isNotNull()
        row = sessions.agg(
            F.count("*").alias("sessions"),
            F.count(F.when(attributed, True)).alias("attributed_sessions"),
            F.sum(F.when(attributed, F.col("k.amount"))).alias("attributed_revenue"),
            F.count(F.when(attributed & (F.col("c.t") > F.col("k.t")), True)).alias("click_after_checkout"),
        ).select(F.lit(int(gap)).cast("long").alias("gap_seconds"), "*")
        out = row if out is None else out.unionByName(row)
    return out


# ---- sizing the streaming jobs ---------------------------------------------------------------

# Delays within which publisher retries are counted, in seconds: 1 second, 1 minute, 1 hour,
# 1 day and 2 days (the ingestion stream's default de-duplication delay).
RETRY_HORIZONS = (("within_1s", 1), ("within_1m", 60), ("within_1h", 3600), ("within_1d", 86400),
                  ("within_2d", 172800))


def retry_latency(status: DataFrame) -> DataFrame:
    """Per feed and UTC day of first publication: how long after an event's first copy its retries come.

    ``status``: ``message_status`` rows of one or more feeds (one row per
    message).  A retry is a valid message whose event id was first published
    under an earlier (publish_time, message_id).  The cumulative counts of
    retries within each horizon tell which de-duplication delay catches what
    share of them.  Both groupings shuffle on (feed, event_id) once; the
    per-event counts are then combined per day with partial aggregation.
    """
    valid = status.filter(F.col("status") == "valid").select("feed", "event_id", "message_id", "publish_time")
    firsts = valid.groupBy("feed", "event_id").agg(F.min(F.struct("publish_time", "message_id")).alias("_first"))
    delay = F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("_first.publish_time"))
    copies = valid.join(firsts, ["feed", "event_id"]).select(
        "feed", "event_id", utc_date(F.col("_first.publish_time")).alias("day"),
        F.when(F.col("message_id") != F.col("_first.message_id"), delay).alias("_delay"))
    per_event = copies.groupBy("feed", "event_id", "day").agg(
        F.count("_delay").alias("_retries"), F.max("_delay").alias("_max"),
        *[F.count(F.when(F.col("_delay") <= F.lit(seconds * 1_000_000), True)).alias(name)
          for name, seconds in RETRY_HORIZONS])
    return per_event.groupBy("feed", "day").agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("_retries") > 0, True)).alias("retried_events"),
        F.sum("_retries").alias("retries"),
        *[F.sum(name).alias(name) for name, _ in RETRY_HORIZONS],
        (F.max("_max") / F.lit(1000.0)).alias("max_retry_delay_ms"))


# Watermark delays to forecast session state for, in seconds: none, 5 minutes, 1 hour, 1 day.
STATE_DELAYS = (0, 300, 3600, 86400)


def session_state_forecast(events: DataFrame, spec: SessionSpec = SessionSpec(),
                           delays: tuple[int, ...] = STATE_DELAYS, bucket_seconds: int = 3600) -> DataFrame:
    """Per watermark delay and hour: sessions opened, closed and held in streaming state.

    A session stream keeps a session in state from its first event until the
    watermark (latest event time minus the delay) passes the session end.  In
    event time the session therefore occupies state over
    ``[session_start, session_end + delay)``.  ``open_at_end`` counts the
    sessions held at the end of the hour and ``peak_open`` is its largest
    value for the delay; rows exist for hours in which a session opens or
    closes.  Only the (delay, hour) deltas are shuffled, with partial
    aggregation, and the running total runs over that table, whose size
    follows the time span and not the event count.
    """
    sessions = session_rollup(events, spec, [], [])
    per_delay = sessions.select(F.explode(F.array(*[F.lit(int(d)).cast("long") for d in delays])).alias("delay_seconds"),
                                "session_start", "session_end")
    closes = F.timestamp_micros(F.unix_micros(F.col("session_end")) + F.col("delay_seconds") * F.lit(1_000_000))
    mark = F.explode(F.array(
        F.struct(floor_time(F.col("session_start"), bucket_seconds).alias("hour_start"),
                 F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(floor_time(closes, bucket_seconds).alias("hour_start"), F.lit(0).alias("o"), F.lit(1).alias("c"))))
    deltas = (per_delay.select("delay_seconds", mark.alias("m"))
              .groupBy("delay_seconds", F.col("m.hour_start").alias("hour_start"))
              .agg(F.sum("m.o").cast("long").alias("opened"), F.sum("m.c").cast("long").alias("closed")))
    running = Window.partitionBy("delay_seconds").orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (deltas.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running))
            .withColumn("peak_open", F.max("open_at_end").over(Window.partitionBy("delay_seconds")))
            .select(F.col("delay_seconds").cast("long").alias("delay_seconds"), "hour_start", "opened", "closed",
                    "open_at_end", "peak_open"))
