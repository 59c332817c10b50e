"""Runnable jobs: each reads the tables in ``base_dir`` and returns its result.

Every job has the signature ``job(spark, base_dir) -> DataFrame``.  Jobs that
write (tables, streams) put their output under a fresh folder in the
session's shared checkpoint folder and return the written result read back.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.operators import approx, graphs
from trailmark.operators import attribution as attr
from trailmark.operators import dimensions as dims
from trailmark.operators import early_answers
from trailmark.operators import emission, journeys
from trailmark.operators import models, prices
from trailmark.operators import reports
from trailmark.operators import session_views as sv
from trailmark.operators.events import first_copies, load_events
from trailmark.operators.parse import message_status, parse_events, reject_messages
from trailmark.operators.publish import to_messages, write_messages
from trailmark.operators.sessions import SessionSpec
from trailmark.plans.daily_load import days_with_messages, load_day
from trailmark.runtime import new_work_dir, saved, unique_name
from trailmark.schemas import ATTRIBUTION_COLUMNS, CHECKOUT, CLICK, KINDS
from trailmark.sinks.attribution_table import append_attributions, create_attribution_table
from trailmark.sources.tables import (FEED_TABLES, read_envelopes, read_product_changes, read_products,
                                     read_user_changes, read_users, table_path)
from trailmark.sinks.event_tables import read_if_present
from trailmark.streaming import attribution as stream_attr
from trailmark.streaming import windows as win
from trailmark.streaming.ingest import await_all, start_ingest_stream
from trailmark.streaming.sources import order_files

LOG = logging.getLogger(__name__)


# ---- parsing -------------------------------------------------------------------------------

def parse_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid clicks, one per message."""
    return parse_events(read_envelopes(spark, base_dir, "click"), CLICK)


def parse_checkout_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid checkouts, one per message."""
    return parse_events(read_envelopes(spark, base_dir, "checkout"), CHECKOUT)


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table: invalid messages of both feeds with their raw bytes and first failing check."""
    rejects = reject_messages(read_envelopes(spark, base_dir, "click"), CLICK).unionByName(
        reject_messages(read_envelopes(spark, base_dir, "checkout"), CHECKOUT))
    return saved(rejects, "quarantine")


# ---- sessions ------------------------------------------------------------------------------

def sessionize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event with its (user, product) inactivity session."""
    return sv.sessionized_events(load_events(spark, base_dir))


def user_product_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: counts and sorted id lists of clicks and checkouts."""
    return sv.session_cogroup(load_events(spark, base_dir))


def session_first_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: earliest click and earliest checkout, each possibly missing."""
    return sv.session_first_events(load_events(spark, base_dir, distinct=False))


def click_only_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abandoned browsing sessions: clicks but no checkout."""
    return sv.click_only_sessions(load_events(spark, base_dir), read_users(spark, base_dir))


def checkout_only_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkouts without any click in their session."""
    return sv.checkout_only_sessions(load_events(spark, base_dir, extras=("amount",)))


# ---- attribution ---------------------------------------------------------------------------

def first_click_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-click attribution rows, not yet written anywhere."""
    return attr.first_click_attribution(load_events(spark, base_dir, distinct=False),
                                        read_users(spark, base_dir))


def first_click_attribution(spark: SparkSession, base_dir: str, table: str | None = None,
                            batch_id: int = 0) -> DataFrame:
    """Batch backfill: quarantine bad messages, attribute the others and append them as batch ``batch_id``.

    Rows go to the existing ``table``, where a rerun replaces its own batch,
    or to a new one without a name given.
    """
    if table is None:
        table = unique_name("attribution")
        create_attribution_table(spark, table, new_work_dir(spark, "attribution"))
    LOG.info("quarantined messages: %s", message_rejects(spark, base_dir).inputFiles()[:1])
    append_attributions(spark, table, first_click_rows(spark, base_dir), batch_id)
    return spark.table(table).select(*ATTRIBUTION_COLUMNS)


def attribution_daily_load(spark: SparkSession, base_dir: str, table: str | None = None, load_date: date | None = None) -> DataFrame:
    """Attribute the sessions that end on ``load_date`` into an existing table; without a date, on each date there is.

    Without a table's name a new one is filled.  Returns the whole table.
    """
    if table is None:
        table = unique_name("attribution")
        create_attribution_table(spark, table, new_work_dir(spark, "attribution"))
    for day in [load_date] if load_date else days_with_messages(spark, base_dir):
        load_day(spark, base_dir, table, day)
    return spark.table(table).select(*ATTRIBUTION_COLUMNS, F.date_from_unix_date(F.col("batch_id").cast("int")).alias("load_date"))


def create_attribution_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the table, fill it, then create it again: the second run changes nothing."""
    work = new_work_dir(spark, "attribution")
    table = unique_name("attribution")
    create_attribution_table(spark, table, work)
    append_attributions(spark, table, first_click_rows(spark, base_dir), batch_id=0)
    create_attribution_table(spark, table, work)
    return spark.table(table).select(*ATTRIBUTION_COLUMNS)


def append_attributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the attribution rows as batch 0 twice to an empty table; they appear once."""
    work = new_work_dir(spark, "attribution")
    table = unique_name("attribution")
    create_attribution_table(spark, table, work)
    rows = first_click_rows(spark, base_dir)
    append_attributions(spark, table, rows, batch_id=0)
    append_attributions(spark, table, rows, batch_id=0)
    return spark.table(table).select(*ATTRIBUTION_COLUMNS, "batch_id")


def last_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's earliest checkout credited to the last click at or before it."""
    return attr.preceding_click_choice(load_events(spark, base_dir, distinct=False),
                                       read_users(spark, base_dir), latest=True)


def preceding_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's earliest checkout credited to the earliest click at or before it."""
    return attr.preceding_click_choice(load_events(spark, base_dir, distinct=False),
                                       read_users(spark, base_dir), latest=False)


def all_checkouts_first_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every checkout of a session with clicks, credited to the session's earliest click."""
    return attr.all_checkouts_first_click(load_events(spark, base_dir, distinct=False),
                                          read_users(spark, base_dir))


def _touches(spark: SparkSession, base_dir: str) -> DataFrame:
    return attr.checkout_touches(load_events(spark, base_dir, extras=("amount",), distinct=False))


def linear_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkout amounts spread equally over the preceding clicks of the session."""
    return attr.linear_weights(_touches(spark, base_dir))


def time_decay_attribution(spark: SparkSession, base_dir: str, half_life_seconds: float = 1800.0) -> DataFrame:
    """Checkout amounts spread over preceding clicks, halving per half-life of distance."""
    return attr.time_decay_weights(_touches(spark, base_dir), half_life_seconds)


def position_based_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """40% to the first and last preceding click, 20% shared by those between."""
    return attr.position_weights(_touches(spark, base_dir))


def lookback_interval_attribution(spark: SparkSession, base_dir: str,
                                  lookback_seconds: float = 3600.0) -> DataFrame:
    """Each checkout credited to the earliest click published in the hour before it."""
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK, distinct=False)
    checkouts = parse_events(read_envelopes(spark, base_dir, "checkout"), CHECKOUT, distinct=False)
    return attr.lookback_attribution(clicks, checkouts, lookback_seconds)


def early_answer_revisions(spark: SparkSession, base_dir: str, timer_seconds: float = 5.0) -> DataFrame:
    """How often a session's early answers are revised, and when they settle, with a timer of five seconds."""
    return early_answers.early_answer_revisions(load_events(spark, base_dir, distinct=False), timer_seconds)


# ---- dimensions ----------------------------------------------------------------------------

def _write_snapshot(spark: SparkSession, snapshot: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply user changes to the user profiles and write the new snapshot."""
    snapshot = dims.upsert_snapshot(read_users(spark, base_dir), read_user_changes(spark, base_dir),
                                    "user_id", ("user_name",))
    return _write_snapshot(spark, snapshot, "user-dimension")


def upsert_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply product changes field by field to the catalog and write the new snapshot."""
    snapshot = dims.upsert_snapshot(read_products(spark, base_dir), read_product_changes(spark, base_dir),
                                    "product_id", ("name", "description", "price"))
    return _write_snapshot(spark, snapshot, "product-dimension")


def user_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's names as validity intervals."""
    return dims.name_history(read_users(spark, base_dir), read_user_changes(spark, base_dir))


def attribution_user_name_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-click attribution with the user's name as it stood when the checkout was published."""
    firsts = attr.first_click_sessions(load_events(spark, base_dir, distinct=False))
    rows = firsts.select(
        F.col("first_checkout.id").alias("checkout_id"), F.col("first_click.id").alias("click_id"),
        "user_id", F.col("first_checkout.t").alias("checkout_time"),
        F.col("first_click.t").alias("click_time"), F.col("first_checkout.pt").alias("_checkout_pt"))
    named = dims.name_as_of(rows, read_users(spark, base_dir), read_user_changes(spark, base_dir),
                            time_col="_checkout_pt")
    return named.select(*ATTRIBUTION_COLUMNS)


# ---- messages ------------------------------------------------------------------------------

def publish_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks re-encoded as JSON messages, written in publish-time order."""
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK)
    path = new_work_dir(spark, "click-messages")
    write_messages(to_messages(clicks, CLICK), path)
    return spark.read.parquet(path)


def _ingest(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    kind = KINDS[feed]
    work = new_work_dir(spark, f"ingest-{feed}")
    await_all(start_ingest_stream(spark, table_path(base_dir, FEED_TABLES[feed]), kind,
                                  f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/events").select(*kind.parsed_columns, "event_date")


def ingest_click_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the click feed into a date-partitioned click table and a quarantine."""
    return _ingest(spark, base_dir, "click")


def ingest_checkout_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the checkout feed into a date-partitioned checkout table and a quarantine."""
    return _ingest(spark, base_dir, "checkout")


# ---- reports -------------------------------------------------------------------------------

def _attributed(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.attributed_sessions(
        load_events(spark, base_dir, extras=("amount", "url", "user_agent"), distinct=False))


def _sessions(spark: SparkSession, base_dir: str, extras: tuple[str, ...] = ()) -> DataFrame:
    return sv.session_summary(load_events(spark, base_dir, extras=extras), extras=extras)


# Long body fields that no report on first copies reads.
LONG_FIELDS = ("url", "user_agent", "ip_address", "shipping_address", "billing_address")


def _first_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK, distinct=False)
    return first_copies(clicks.drop(*LONG_FIELDS), "click_id")


def _first_checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    checkouts = parse_events(read_envelopes(spark, base_dir, "checkout"), CHECKOUT, distinct=False)
    return first_copies(checkouts.drop(*LONG_FIELDS), "checkout_id")


def attribution_with_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribution rows with the session's product and its catalog name and list price."""
    return reports.attribution_with_product(_attributed(spark, base_dir), read_users(spark, base_dir),
                                            read_products(spark, base_dir))


def click_to_checkout_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload-time distance from the attributed click to the attributed checkout."""
    return reports.click_to_checkout_latency(_attributed(spark, base_dir))


def attributed_revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed checkouts and their amounts per product."""
    return reports.attributed_revenue_by_product(_attributed(spark, base_dir), read_products(spark, base_dir))


def revenue_by_traffic_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed checkouts and revenue per utm_source of the attributed click."""
    return reports.revenue_by_traffic_source(_attributed(spark, base_dir))


def data_driven_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases credited to traffic sources by how many would be lost without each of them."""
    return journeys.channel_credit(saved(_user_steps(spark, base_dir), "user-steps"))


def _user_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks, checkouts = (parse_events(read_envelopes(spark, base_dir, kind.feed), kind, distinct=False) for kind in (CLICK, CHECKOUT))
    return journeys.user_steps(clicks, checkouts)


def conversion_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of traffic sources that users pass through before they buy or leave."""
    return journeys.conversion_paths(_user_steps(spark, base_dir))


def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion of each product's visitors before and after every change of its list price."""
    return prices.price_change_effect(_sessions(spark, base_dir), read_products(spark, base_dir), read_product_changes(spark, base_dir))


def session_emission_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and watermark delay, how long after its last event a session's result can be emitted."""
    return emission.session_emission_delay(load_events(spark, base_dir, distinct=False))


def conversion_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of browsing sessions that convert, per product."""
    return reports.conversion_rate_by_product(_sessions(spark, base_dir), read_products(spark, base_dir))


def daily_conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, clicks, checkouts and conversions per UTC day."""
    return reports.daily_conversion_funnel(_sessions(spark, base_dir))


def device_conversion_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion of browsing sessions by the device class of their earliest click."""
    return reports.device_conversion_breakdown(_sessions(spark, base_dir, extras=("user_agent",)))


def session_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily session size and duration statistics."""
    return reports.session_length_stats(_sessions(spark, base_dir))


def sessions_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions, conversions, products and first/last activity."""
    return reports.sessions_per_user(_sessions(spark, base_dir))


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts and users by UTC weekday and hour."""
    return reports.hourly_activity_profile(load_events(spark, base_dir))


def repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users buying on two or more UTC days."""
    return reports.repeat_buyers(_first_checkouts(spark, base_dir))


def rfm_user_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buying user."""
    return reports.rfm_user_scores(_first_checkouts(spark, base_dir))


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention of users by the week of their first click."""
    return reports.weekly_cohort_retention(
        parse_events(read_envelopes(spark, base_dir, "click"), CLICK, distinct=False))


def top_products_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most clicked products per UTC day."""
    return reports.top_products_daily(_first_clicks(spark, base_dir), read_products(spark, base_dir))


def price_discrepancy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often clicked prices stray more than 20% from the list price."""
    return reports.price_discrepancy_report(_first_clicks(spark, base_dir), read_products(spark, base_dir))


def unknown_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity of users missing from the user dimension."""
    return reports.unknown_user_events(load_events(spark, base_dir), read_users(spark, base_dir))


def unknown_product_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity of products missing from the catalog."""
    return reports.unknown_product_events(load_events(spark, base_dir), read_products(spark, base_dir))


def high_velocity_users(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    """Users with at least ``threshold`` clicks in one UTC hour."""
    return reports.high_velocity_users(_first_clicks(spark, base_dir), threshold)


def duplicate_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily redeliveries and publisher retries per feed."""
    out = None
    for feed, kind in (("click", CLICK), ("checkout", CHECKOUT)):
        env = read_envelopes(spark, base_dir, feed)
        part = reports.duplicate_message_report(env, message_status(env, kind), feed)
        out = part if out is None else out.unionByName(part)
    return out


def feed_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily valid and rejected message counts by reason per feed."""
    status = message_status(read_envelopes(spark, base_dir, "click"), CLICK).unionByName(
        message_status(read_envelopes(spark, base_dir, "checkout"), CHECKOUT))
    return reports.feed_quality_daily(status)


def user_product_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, product) pairs that the old concatenated key would merge; expected empty."""
    return reports.user_product_key_collisions(load_events(spark, base_dir))


def product_pair_affinity(spark: SparkSession, base_dir: str, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together by one user on one day."""
    return reports.product_pair_affinity(_first_checkouts(spark, base_dir), min_baskets)


def product_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between products on consecutive clicks of a user."""
    return reports.product_transition_counts(_first_clicks(spark, base_dir))


def payload_time_late_events(spark: SparkSession, base_dir: str, delay_seconds: float = 3600.0) -> DataFrame:
    """Events a payload-time stream with this delay would drop as late."""
    return reports.payload_time_late_events(load_events(spark, base_dir), delay_seconds)


# ---- streaming -----------------------------------------------------------------------------

def _stream_attribution(spark: SparkSession, base_dir: str, start, **options) -> DataFrame:
    """Run an attribution stream beside the stream that quarantines bad messages; store how many rows came too late."""
    work = new_work_dir(spark, "attribution-stream")
    table = unique_name("attribution")
    create_attribution_table(spark, table, f"{work}/table")
    feeds = table_path(base_dir, "click_feed"), table_path(base_dir, "checkout_feed")
    late = stream_attr.LateRowCounter()
    spark.streams.addListener(late)
    try:
        quarantine = stream_attr.start_quarantine(spark, *feeds, f"{work}/quarantine", f"{work}/quarantine-checkpoint")
        query = start(spark, *feeds, table, lambda: read_users(spark, base_dir), f"{work}/checkpoint", **options)
        await_all([query, quarantine])
        dropped = late.total(query)
    finally:
        spark.streams.removeListener(late)
    spark.createDataFrame([(table, dropped)], "table_name string, late_rows bigint").write.parquet(f"{work}/late-rows")
    LOG.info("attribution stream into %s dropped %d late rows; quarantine in %s/quarantine", table, dropped, work)
    return spark.table(table).select(*ATTRIBUTION_COLUMNS)


def first_click_attribution_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds as streams; each closed session's attribution appended once."""
    return _stream_attribution(spark, base_dir, stream_attr.start_final_attribution)


def first_click_attribution_early_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds as streams; every touched session's current answer appended per micro-batch."""
    return _stream_attribution(spark, base_dir, stream_attr.start_early_attribution)


def first_click_attribution_silent_feed(spark: SparkSession, base_dir: str, idle_seconds: float = 600.0) -> DataFrame:
    """The closed-session stream, in which a silent feed holds sessions open for ten minutes at most.

    Events of a feed that resumes after its sessions have closed go to a side table.
    """
    side = new_work_dir(spark, "resumed-feed")
    late = win.start_late_event_capture(spark, _feed(base_dir, "click"), _feed(base_dir, "checkout"), f"{side}/late", f"{side}/frontier",
                                        f"{side}/checkpoint", idle_seconds=idle_seconds)
    rows = _stream_attribution(spark, base_dir, stream_attr.start_final_attribution, idle_seconds=idle_seconds)
    _await(late)
    return rows


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _feed(base_dir: str, feed: str) -> str:
    return table_path(base_dir, FEED_TABLES[feed])


def stream_product_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per product in five-minute windows, each appended once its window closes."""
    work = new_work_dir(spark, "product-click-counts")
    counts = win.product_click_counts(win.valid_click_stream(spark, _feed(base_dir, "click"), "10 minutes"))
    _await(win.write_files(counts, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("window_start", "window_end", "product_id", "clicks")


def stream_trending_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five products per one-hour window sliding every ten minutes."""
    work = new_work_dir(spark, "trending-products")
    counts = win.sliding_product_counts(win.valid_click_stream(spark, _feed(base_dir, "click"), "10 minutes"))
    _await(win.write_batches(counts, f"{work}/out", f"{work}/checkpoint", win.top_per_window))
    return spark.read.parquet(f"{work}/out").select("window_start", "rank", "product_id", "clicks")


def stream_click_burst_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with twenty or more clicks in a one-minute window."""
    work = new_work_dir(spark, "click-bursts")
    bursts = win.click_bursts(win.valid_click_stream(spark, _feed(base_dir, "click"), "1 minute"))
    _await(win.write_files(bursts, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("user_id", "window_start", "clicks")


def stream_dedup_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per click id from a stream holding redeliveries and retries."""
    work = new_work_dir(spark, "dedup-clicks")
    _await(win.write_files(win.dedup_clicks(spark, _feed(base_dir, "click")), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(
        "click_id", "message_id", "publish_time", "user_id", "product_id", "datetime_occured")


def stream_enrich_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click message with the user's name and the product's catalog name."""
    work = new_work_dir(spark, "enrich-clicks")
    _await(win.start_click_enrichment(spark, _feed(base_dir, "click"), read_users(spark, base_dir),
                                      read_products(spark, base_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(
        "message_id", "click_id", "user_id", "product_id", "datetime_occured", "user_name", "product_name")


def stream_interval_join_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkout-click pairs of the same user and product within the hour before the checkout."""
    work = new_work_dir(spark, "interval-join")
    pairs = win.interval_join(spark, _feed(base_dir, "click"), _feed(base_dir, "checkout"))
    _await(win.write_files(pairs, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("checkout_id", "click_id", "user_id", "product_id")


USER_CHANGES_SCHEMA = "change_id BIGINT, user_id STRING, user_name STRING, source STRING, changed_at TIMESTAMP"


def stream_user_dimension_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """User changes streamed and merged batch by batch into the user dimension."""
    work = new_work_dir(spark, "user-dimension-stream")
    _await(win.start_user_dimension_stream(spark, table_path(base_dir, "user_changes"), USER_CHANGES_SCHEMA,
                                           read_users(spark, base_dir), f"{work}/snapshots", f"{work}/checkpoint"))
    return win.latest_snapshot(spark, f"{work}/snapshots")


def _write_steps(envelopes: DataFrame, path: str, steps: int) -> None:
    """Write a feed for a replay: ``steps`` batches of files, with each row's place in the order of arrival, from 0 to 1.

    The feed's own files arrive in the order in which a stream reads them, by modification time.
    """
    place = [F.col(f"_metadata.{c}").alias(f"_{c}") for c in ("file_modification_time", "file_path", "row_index")]
    placed = envelopes.select("*", *place)
    files = placed.groupBy("_file_modification_time", "_file_path").agg((F.max("_row_index") + 1).alias("_rows"))
    whole = Window.partitionBy(F.lit(0))
    before = whole.orderBy("_file_modification_time", "_file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file_path", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                         F.sum("_rows").over(whole).alias("_total"))
    arrival = (F.col("_start") + F.col("_row_index")) / F.col("_total")
    rows = placed.join(files, "_file_path").select(*envelopes.columns, arrival.alias("arrival"))
    if steps > 1:
        rows = rows.repartitionById(steps, F.floor(F.col("arrival") * steps).cast("int"))
    rows.write.parquet(path)
    order_files(envelopes.sparkSession, path)


def stream_late_event_capture(spark: SparkSession, base_dir: str, steps: int = 1) -> DataFrame:
    """Events arriving after their session closed, kept in a side table.

    Both feeds are replayed in order of arrival, each event judged by those
    before it, so the number of ``steps``, batches, doesn't change the answer.
    """
    work = new_work_dir(spark, "late-events")
    for name in ("click", "checkout"):
        _write_steps(read_envelopes(spark, base_dir, name), f"{work}/{name}", steps)
    _await(win.start_late_event_capture(spark, f"{work}/click", f"{work}/checkout", f"{work}/late", f"{work}/frontier",
                                        f"{work}/checkpoint", max_files_per_trigger=1 if steps > 1 else None, arrival=True))
    late = read_if_present(spark, f"{work}/late")
    if late is None:
        return spark.createDataFrame([], LATE_EVENT_SCHEMA)
    return late.select("event_type", "message_id", "event_id", "user_id", "product_id", "publish_time",
                       "datetime_occured")


LATE_EVENT_SCHEMA = ("event_type STRING, message_id STRING, event_id STRING, user_id STRING, product_id STRING, "
                     "publish_time TIMESTAMP, datetime_occured STRING")


# ---- approximate, sampled and graph jobs ---------------------------------------------------

def _click_messages(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Some columns of the valid clicks, one row per message."""
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK, distinct=False)
    return clicks.select("message_id", *columns).distinct()


def approx_daily_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clicking users per UTC day, from mergeable HLL sketches."""
    return approx.daily_unique_users(_click_messages(spark, base_dir, "publish_time", "user_id"))


def approx_distinct_products_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products clicked per user, from HLL sketches."""
    return approx.distinct_products_per_user(_click_messages(spark, base_dir, "user_id", "product_id"))


def publish_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and tail of publish delay per feed and UTC day."""
    return approx.publish_delay_quantiles(load_events(spark, base_dir))


def approx_checkout_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate click-to-checkout latency quantiles per URL category of the attributed click."""
    attributed = _attributed(spark, base_dir)
    latency = reports.click_to_checkout_latency(attributed).join(
        attributed.select(F.col("k.id").alias("checkout_id"), F.col("c.url").alias("url")), "checkout_id")
    return approx.checkout_latency_quantiles(latency)


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with at least 1% of all clicks, from Misra-Gries summaries."""
    clicks = parse_events(read_envelopes(spark, base_dir, "click"), CLICK)
    return approx.heavy_hitters(clicks, "product_id")


def sampled_session_audit(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable uniform sample of sessions with their full co-group detail."""
    return approx.sample_sessions(sv.session_cogroup(load_events(spark, base_dir)), fraction, seed)


def shared_ip_user_clusters(spark: SparkSession, base_dir: str, max_users_per_ip: int = 50) -> DataFrame:
    """Users linked through shared IP addresses, grouped into connected clusters."""
    events = load_events(spark, base_dir, extras=("ip_address",), distinct=False)
    uses = events.filter(F.col("ip_address").isNotNull()).select("user_id", "ip_address").distinct()
    crowded = uses.groupBy("ip_address").agg(F.count("*").alias("_users")).filter(
        F.col("_users") > max_users_per_ip)
    kept = uses.join(crowded, "ip_address", "left_anti").withColumn(
        "_order", F.col("user_id").try_cast("decimal(38,0)"))
    labels = graphs.connected_components(kept, "user_id", "ip_address", "_order")
    sized = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sized, "label").filter(F.col("cluster_size") >= 2)
            .select("user_id", F.col("label.o").cast("string").alias("cluster_id"), "cluster_size"))


def product_transition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of products over the click transition graph."""
    edges = reports.product_transition_counts(_first_clicks(spark, base_dir))
    return graphs.pagerank(edges, "from_product", "to_product", "transitions")


# ---- models --------------------------------------------------------------------------------

def user_behavior_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """One behaviour cluster per user from click and checkout activity."""
    events = load_events(spark, base_dir, extras=("amount", "user_agent"))
    features = models.user_activity(events, sv.session_summary(events))
    return models.behaviour_clusters(features, k)


def session_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion probability of the last week's sessions from their first click."""
    extras = ("url", "user_agent", "price", "publish_time")
    sessions = sv.session_summary(load_events(spark, base_dir, extras=extras[:3]), extras=extras)
    # Training passes over the features many times; saved, the feeds are parsed once.
    return models.conversion_model(saved(models.first_click_features(sessions), "first-click-features"))


def product_recommendations(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Products each user is most likely to click or buy next, with catalog names."""
    recs = models.recommend_products(load_events(spark, base_dir), top)
    return recs.join(read_products(spark, base_dir).select("product_id", F.col("name").alias("product_name")),
                     "product_id", "left").select("user_id", "rank", "product_id", "product_name", "score")


# ---- single operators over the whole tables ------------------------------------------------

def click_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click feed's raw envelopes, copies included."""
    return read_envelopes(spark, base_dir, "click")


def checkout_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checkout feed's raw envelopes, copies included."""
    return read_envelopes(spark, base_dir, "checkout")


def user_dimension_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user dimension as the jobs read it: ``user_id, user_name``."""
    return read_users(spark, base_dir)


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message of both feeds as text; NULL where the bytes are not UTF-8."""
    out = None
    for feed in ("click", "checkout"):
        env = read_envelopes(spark, base_dir, feed)
        text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
        part = env.select(F.lit(feed).alias("feed"), "message_id", "publish_time", text.alias("text")).distinct()
        out = part if out is None else out.unionByName(part)
    return out


def valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks and checkouts in one event layout, one row per message."""
    return load_events(spark, base_dir)


def keyed_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events keyed by the (user_id, product_id) pair: click and checkout messages per key."""
    return load_events(spark, base_dir).groupBy("user_id", "product_id").agg(
        F.count(F.when(F.col("event_type") == "click", True)).alias("clicks"),
        F.count(F.when(F.col("event_type") == "checkout", True)).alias("checkouts"))


def sessions_with_checkout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-grouped sessions holding at least one checkout."""
    return sv.session_cogroup(load_events(spark, base_dir)).filter(F.size("checkout_ids") > 0)


def sessions_with_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-grouped sessions holding at least one click."""
    return sv.session_cogroup(load_events(spark, base_dir)).filter(F.size("click_ids") > 0)


def session_first_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest click of every session that has one."""
    return (sv.session_first_events(load_events(spark, base_dir, distinct=False))
            .filter(F.col("first_click_id").isNotNull())
            .select("user_id", "product_id", "session_start", "first_click_id", "first_click_time"))


def session_first_checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest checkout of every session that has one."""
    return (sv.session_first_events(load_events(spark, base_dir, distinct=False))
            .filter(F.col("first_checkout_id").isNotNull())
            .select("user_id", "product_id", "session_start", "first_checkout_id", "first_checkout_time"))


def attribution_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The attribution pair of every attributed session, before the user lookup."""
    firsts = attr.first_click_sessions(load_events(spark, base_dir, distinct=False))
    return attr.attribution_rows(firsts, "first_checkout", "first_click")


def publish_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events of both feeds re-encoded as JSON messages, written in publish-time order."""
    path = new_work_dir(spark, "event-messages")
    for feed, kind in (("click", CLICK), ("checkout", CHECKOUT)):
        parsed = parse_events(read_envelopes(spark, base_dir, feed), kind)
        write_messages(to_messages(parsed, kind), f"{path}/feed={feed}")
    return spark.read.parquet(path).select("feed", "message_id", "publish_time", "value")


def attribution_gap_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed sessions and revenue for session gaps of 15 minutes, 1 hour, 4 hours and 1 day."""
    return reports.gap_sensitivity(load_events(spark, base_dir, extras=("amount",), distinct=False))


def checkout_retry_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and day, how long after an event's first publication its publisher retries arrive."""
    status = message_status(read_envelopes(spark, base_dir, "click"), CLICK).unionByName(
        message_status(read_envelopes(spark, base_dir, "checkout"), CHECKOUT))
    return reports.retry_latency(status)


def session_state_size_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions a session stream would hold in state, per watermark delay and hour."""
    return reports.session_state_forecast(load_events(spark, base_dir, distinct=False))
