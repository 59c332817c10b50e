"""Streaming jobs read the feeds as streams in one pass; their final output against SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, normalized
from trailmark.plans import expected_sql as sql
from trailmark.plans import jobs

CASES = {
    "first_click_attribution_stream": (jobs.first_click_attribution_stream, sql.FIRST_CLICK_ATTRIBUTION_STREAM),
    "first_click_attribution_silent_feed": (jobs.first_click_attribution_silent_feed, sql.FIRST_CLICK_ATTRIBUTION_SILENT_FEED),
    "stream_product_click_counts": (jobs.stream_product_click_counts, sql.STREAM_PRODUCT_CLICK_COUNTS),
    "stream_trending_products": (jobs.stream_trending_products, sql.STREAM_TRENDING_PRODUCTS),
    "stream_click_burst_alerts": (jobs.stream_click_burst_alerts, sql.STREAM_CLICK_BURST_ALERTS),
    "stream_enrich_clicks": (jobs.stream_enrich_clicks, sql.STREAM_ENRICH_CLICKS),
    "stream_interval_join_attribution": (jobs.stream_interval_join_attribution,
                                         sql.STREAM_INTERVAL_JOIN_ATTRIBUTION),
    "stream_user_dimension_upserts": (jobs.stream_user_dimension_upserts, sql.STREAM_USER_DIMENSION_UPSERTS),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name, tables):
    job, statement = CASES[name]
    base = data_dir(tables)
    assert_same_rows(job(spark, base), base, statement)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dedup_keeps_one_row_per_click(spark, tables):
    base = data_dir(tables)
    out = jobs.stream_dedup_clicks(spark, base)
    clicks = jobs.parse_click_events(spark, base)
    assert out.count() == out.select("click_id").distinct().count()
    key = ["click_id", "user_id", "product_id", "datetime_occured"]
    assert normalized(out.select(*key).collect()) == normalized(clicks.select(*key).distinct().collect())


def test_early_panes_end_with_batch_answer(spark):
    # One pass delivers every event in one micro-batch, so each session's last pane is its final answer.
    base = data_dir("sf0.01")
    panes = jobs.first_click_attribution_early_panes(spark, base)
    batch = jobs.first_click_rows(spark, base)
    assert normalized(panes.distinct().collect()) == normalized(batch.collect())
