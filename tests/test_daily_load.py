"""Daily attribution loads in any order. The messages are made up for the test."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.conftest import assert_same_rows
from trailmark.plans import expected_sql, jobs

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
SCHEMA = "message_id string, publish_time timestamp, value binary"


def write_feeds(spark, folder, events):
    """events: (hours after the start, kind, user)."""
    for name, kind in (("click_feed", "click"), ("checkout_feed", "checkout")):
        rows = [(f"{kind}{i}", START + timedelta(hours=h), json.dumps({f"{kind}_id": f"{kind}{i}", "user_id": user, "product_id": "p",
                                                                      "datetime_occured": f"{h:09.3f}"}).encode())
                for i, (h, k, user) in enumerate(events) if k == kind] + [(f"bad {kind}", START, b"{")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def contents(spark, table):
    return sorted((r.checkout_id, r.click_id, r.batch_id) for r in spark.table(table).collect())


def test_job_loads_every_date(spark, small_dir):
    assert_same_rows(jobs.attribution_daily_load(spark, small_dir), small_dir, expected_sql.ATTRIBUTION_DAILY_LOAD)
