"""Spark's size estimates of parsed feeds, by which it decides what to broadcast."""

from __future__ import annotations

import re

import pytest

from trailmark.plans import jobs

FEED_JOINS = ("duplicate_message_report", "last_click_attribution", "linear_attribution", "position_based_attribution",
              "preceding_click_attribution", "time_decay_attribution", "checkout_only_sessions")
UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


def _size(line: str) -> float:
    number, unit = re.search(r"sizeInBytes=([\d.]+) (\w+)", line).groups()
    return float(number) * UNITS[unit]


@pytest.mark.parametrize("job", FEED_JOINS)
def test_parsed_messages_keep_their_size(spark, tiny_dir, job):
    plan = getattr(jobs, job)(spark, tiny_dir)._jdf.queryExecution().stringWithStats().split("== Physical Plan ==")[0]
    lines = [line for line in plan.splitlines() if "sizeInBytes=" in line]
    parsed = [k for k, line in enumerate(lines) if "Generate explode" in line and "Generate explode" in "".join(lines[k + 1:k + 3])]
    assert parsed
    for k in parsed:
        reader = next(line for line in reversed(lines[:k]) if not line.lstrip(" :+-").startswith("Filter"))
        assert _size(reader) > _size(lines[k]) / 15


@pytest.mark.parametrize("job", ["position_based_attribution", "time_decay_attribution", "preceding_click_attribution", "checkout_only_sessions",
                                 "all_checkouts_first_click"])
def test_no_part_of_a_feed_is_collected_for_a_join(spark, tiny_dir, job):
    # These tables are small enough for Spark to broadcast them by its own choice.
    plan = getattr(jobs, job)(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", ["first_click_rows", "last_click_attribution", "preceding_click_attribution", "all_checkouts_first_click"])
def test_user_names_are_not_collected_for_a_join(spark, tiny_dir, job):
    plan = getattr(jobs, job)(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "SortMergeJoin [user_id#" in joins[0] and "LeftOuter" in joins[0]
