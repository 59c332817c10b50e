"""Publishing parsed clicks as messages and parsing them again gives back the same rows."""

from __future__ import annotations

from tests.conftest import data_dir, normalized
from trailmark.operators.parse import parse_events
from trailmark.operators.publish import to_messages
from trailmark.plans import jobs
from trailmark.schemas import CHECKOUT, CLICK
from trailmark.sources.tables import read_envelopes


def test_click_messages_round_trip(spark):
    base = data_dir("odd")
    published = jobs.publish_click_messages(spark, base)
    original = jobs.parse_click_events(spark, base)
    assert published.count() == original.count()
    again = parse_events(published, CLICK)
    assert normalized(again.collect()) == normalized(original.collect())


def test_checkout_messages_round_trip_keeps_newlines_and_non_ascii(spark):
    # A made-up checkout with a multi-line, non-ASCII address.
    raw = spark.createDataFrame(
        [("m1", "2024-03-04 10:00:00",
          '{"checkout_id": "k1", "user_id": 7, "product_id": "p", "shipping_address": "1 Å St\\nΕλπίδος", '
          '"total_amount": 12.5, "datetime_occured": "2024-03-04 10:00:00.000"}'.encode())],
        "message_id string, publish_time string, value binary",
    ).selectExpr("message_id", "CAST(publish_time AS TIMESTAMP) AS publish_time", "value")
    parsed = parse_events(raw, CHECKOUT)
    row = parsed.collect()[0]
    assert row["shipping_address"] == "1 Å St\nΕλπίδος"
    assert row["user_id"] == "7"
    back = parse_events(to_messages(parsed, CHECKOUT), CHECKOUT)
    assert normalized(back.collect()) == normalized(parsed.collect())


def test_publish_keeps_nulls_as_json_null(spark):
    base = data_dir("sf0.001")
    clicks = parse_events(read_envelopes(spark, base, "click"), CLICK).limit(5)
    bodies = [bytes(r["value"]).decode() for r in to_messages(clicks, CLICK).collect()]
    assert all('"datetime_occured"' in b for b in bodies)
    assert all(b.count('":') >= len(CLICK.fields) for b in bodies)


def test_both_feeds_round_trip(spark):
    base = data_dir("odd")
    published = jobs.publish_event_messages(spark, base)
    for feed, kind, original in (("click", CLICK, jobs.parse_click_events(spark, base)),
                                 ("checkout", CHECKOUT, jobs.parse_checkout_events(spark, base))):
        again = parse_events(published.filter(published.feed == feed).drop("feed"), kind)
        assert normalized(again.collect()) == normalized(original.collect())
