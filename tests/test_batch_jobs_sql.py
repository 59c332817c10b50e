"""Batch jobs against their SQL statement of the expected result, on two table sets.

``sf0.01`` is the regular data; ``odd`` adds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from trailmark.plans import expected_sql as sql
from trailmark.plans import jobs

CASES = {
    "session_emission_delay": (jobs.session_emission_delay, sql.SESSION_EMISSION_DELAY),
    "parse_click_events": (jobs.parse_click_events, sql.PARSE_CLICK_EVENTS),
    "parse_checkout_events": (jobs.parse_checkout_events, sql.PARSE_CHECKOUT_EVENTS),
    "message_rejects": (jobs.message_rejects, sql.MESSAGE_REJECTS),
    "sessionize_events": (jobs.sessionize_events, sql.SESSIONIZE_EVENTS),
    "user_product_sessions": (jobs.user_product_sessions, sql.USER_PRODUCT_SESSIONS),
    "session_first_events": (jobs.session_first_events, sql.SESSION_FIRST_EVENTS),
    "click_only_sessions": (jobs.click_only_sessions, sql.CLICK_ONLY_SESSIONS),
    "checkout_only_sessions": (jobs.checkout_only_sessions, sql.CHECKOUT_ONLY_SESSIONS),
    "first_click_attribution": (jobs.first_click_attribution, sql.FIRST_CLICK_ATTRIBUTION),
    "create_attribution_table": (jobs.create_attribution_table_job, sql.FIRST_CLICK_ATTRIBUTION),
    "append_attributions": (jobs.append_attributions_job, sql.APPEND_ATTRIBUTIONS),
    "last_click_attribution": (jobs.last_click_attribution, sql.LAST_CLICK_ATTRIBUTION),
    "preceding_click_attribution": (jobs.preceding_click_attribution, sql.PRECEDING_CLICK_ATTRIBUTION),
    "all_checkouts_first_click": (jobs.all_checkouts_first_click, sql.ALL_CHECKOUTS_FIRST_CLICK),
    "linear_attribution": (jobs.linear_attribution, sql.LINEAR_ATTRIBUTION),
    "position_based_attribution": (jobs.position_based_attribution, sql.POSITION_BASED_ATTRIBUTION),
    "time_decay_attribution": (jobs.time_decay_attribution, sql.TIME_DECAY_ATTRIBUTION),
    "lookback_interval_attribution": (jobs.lookback_interval_attribution, sql.LOOKBACK_INTERVAL_ATTRIBUTION),
    "ingest_click_feed": (jobs.ingest_click_feed, sql.INGEST_CLICK_FEED),
    "ingest_checkout_feed": (jobs.ingest_checkout_feed, sql.INGEST_CHECKOUT_FEED),
    "upsert_user_dimension": (jobs.upsert_user_dimension, sql.UPSERT_USER_DIMENSION),
    "upsert_product_dimension": (jobs.upsert_product_dimension, sql.UPSERT_PRODUCT_DIMENSION),
    "user_name_history": (jobs.user_name_history, sql.USER_NAME_HISTORY),
    "attribution_user_name_as_of": (jobs.attribution_user_name_as_of, sql.ATTRIBUTION_USER_NAME_AS_OF),
    "attribution_with_product": (jobs.attribution_with_product, sql.ATTRIBUTION_WITH_PRODUCT),
    "click_to_checkout_latency": (jobs.click_to_checkout_latency, sql.CLICK_TO_CHECKOUT_LATENCY),
    "attributed_revenue_by_product": (jobs.attributed_revenue_by_product, sql.ATTRIBUTED_REVENUE_BY_PRODUCT),
    "revenue_by_traffic_source": (jobs.revenue_by_traffic_source, sql.REVENUE_BY_TRAFFIC_SOURCE),
    "conversion_rate_by_product": (jobs.conversion_rate_by_product, sql.CONVERSION_RATE_BY_PRODUCT),
    "daily_conversion_funnel": (jobs.daily_conversion_funnel, sql.DAILY_CONVERSION_FUNNEL),
    "device_conversion_breakdown": (jobs.device_conversion_breakdown, sql.DEVICE_CONVERSION_BREAKDOWN),
    "session_length_stats": (jobs.session_length_stats, sql.SESSION_LENGTH_STATS),
    "sessions_per_user": (jobs.sessions_per_user, sql.SESSIONS_PER_USER),
    "hourly_activity_profile": (jobs.hourly_activity_profile, sql.HOURLY_ACTIVITY_PROFILE),
    "repeat_buyers": (jobs.repeat_buyers, sql.REPEAT_BUYERS),
    "rfm_user_scores": (jobs.rfm_user_scores, sql.RFM_USER_SCORES),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention, sql.WEEKLY_COHORT_RETENTION),
    "top_products_daily": (jobs.top_products_daily, sql.TOP_PRODUCTS_DAILY),
    "price_discrepancy_report": (jobs.price_discrepancy_report, sql.PRICE_DISCREPANCY_REPORT),
    "unknown_user_events": (jobs.unknown_user_events, sql.UNKNOWN_USER_EVENTS),
    "unknown_product_events": (jobs.unknown_product_events, sql.UNKNOWN_PRODUCT_EVENTS),
    "high_velocity_users": (jobs.high_velocity_users, sql.HIGH_VELOCITY_USERS),
    "duplicate_message_report": (jobs.duplicate_message_report, sql.DUPLICATE_MESSAGE_REPORT),
    "feed_quality_daily": (jobs.feed_quality_daily, sql.FEED_QUALITY_DAILY),
    "user_product_key_collisions": (jobs.user_product_key_collisions, sql.USER_PRODUCT_KEY_COLLISIONS),
    "product_pair_affinity": (jobs.product_pair_affinity, sql.PRODUCT_PAIR_AFFINITY),
    "product_transition_counts": (jobs.product_transition_counts, sql.PRODUCT_TRANSITION_COUNTS),
    "conversion_paths": (jobs.conversion_paths, sql.CONVERSION_PATHS),
    "price_change_effect": (jobs.price_change_effect, sql.PRICE_CHANGE_EFFECT),
    "payload_time_late_events": (jobs.payload_time_late_events, sql.PAYLOAD_TIME_LATE_EVENTS),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    job, statement = CASES[name]
    base = data_dir(tables)
    assert_same_rows(job(spark, base), base, statement)


OPERATOR_CASES = {
    "click_source": (jobs.click_source, sql.CLICK_SOURCE),
    "checkout_source": (jobs.checkout_source, sql.CHECKOUT_SOURCE),
    "user_dimension_scan": (jobs.user_dimension_scan, sql.USER_DIMENSION_SCAN),
    "decode_messages": (jobs.decode_messages, sql.DECODE_MESSAGES),
    "valid_events": (jobs.valid_events, sql.PARSE_EVENTS),
    "keyed_event_counts": (jobs.keyed_event_counts, sql.KEY_BY_USER_PRODUCT),
    "sessions_with_checkout": (jobs.sessions_with_checkout, sql.FILTER_HAS_CHECKOUT),
    "sessions_with_click": (jobs.sessions_with_click, sql.FILTER_HAS_CLICK),
    "session_first_clicks": (jobs.session_first_clicks, sql.FIRST_CLICK),
    "session_first_checkouts": (jobs.session_first_checkouts, sql.FIRST_CHECKOUT),
    "attribution_selection": (jobs.attribution_selection, sql.SELECT_ATTRIBUTION),
    "first_click_rows": (jobs.first_click_rows, sql.FIRST_CLICK_ATTRIBUTION),
    "attribution_gap_sensitivity": (jobs.attribution_gap_sensitivity, sql.ATTRIBUTION_GAP_SENSITIVITY),
    "checkout_retry_latency": (jobs.checkout_retry_latency, sql.CHECKOUT_RETRY_LATENCY),
    "session_state_size_forecast": (jobs.session_state_size_forecast, sql.SESSION_STATE_SIZE_FORECAST),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(OPERATOR_CASES))
def test_operator_job_matches_sql(spark, name, tables):
    job, statement = OPERATOR_CASES[name]
    base = data_dir(tables)
    assert_same_rows(job(spark, base), base, statement)
