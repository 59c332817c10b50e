"""Replayed early answers against a plain loop over each session's events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from trailmark.operators.early_answers import LONG_AGO, early_answer_revisions, last_starts, timer_starts
from trailmark.operators.events import load_events
from trailmark.plans import jobs

SECOND = timedelta(seconds=1)


def plain_loop(events):
    """events: (user, product, publish time, type, id, payload time) of valid messages."""
    keys = {}
    for user, product, *event in events:
        keys.setdefault((user, product), []).append(tuple(event))
    out = []
    for key, own in keys.items():
        own.sort()
        sessions, last = [], None
        for e in own:
            if last is None or e[0] - last >= 3600 * SECOND:
                sessions.append([])
            sessions[-1].append(e)
            last = e[0]
        for session in sessions:
            panes, i = [], 0
            while i < len(session):
                fires = session[i][0] + 5 * SECOND
                while i < len(session) and session[i][0] < fires:
                    i += 1
                first = lambda kind: min(((t, id) for _, k, id, t in session[:i] if k == kind), default=(None, None))[1]
                if first("click") and first("checkout"):
                    panes.append((fires, (first("checkout"), first("click"))))
            if panes:
                revised = [f for (_, a), (f, b) in zip(panes, panes[1:]) if a != b]
                out.append((*key, session[0][0], len(panes), len(revised), *panes[0][1], panes[0][0], *panes[-1][1], (revised or [panes[0][0]])[-1]))
    return sorted(out)


def rows_of(events):
    return [tuple(r) for r in events.select("user_id", "product_id", "publish_time", "event_type", "event_id", "datetime_occured").collect()]


@pytest.mark.parametrize("partitions", [2, 40])
def test_same_revisions_as_a_plain_loop(spark, partitions):
    rng = random.Random(partitions)
    start, events = datetime(2024, 3, 4), []
    for user, n, pause in (("1", 3000, 0.9), ("2", 300, 4), ("3", 200, 1500)):  # the first user's burst spans many ranges
        at = start
        for k in range(n):
            at += timedelta(microseconds=rng.choice([0, rng.randrange(int(2e6 * pause)), 5_000_000 if rng.random() < 0.1 else 1]))
            events.append((user, "p", at, rng.choice(["click", "checkout"]), f"{user}-{rng.randrange(n)}", str(rng.randrange(10**6))))
    rng.shuffle(events)
    table = spark.createDataFrame(events, "user_id string, product_id string, publish_time timestamp, event_type string, event_id string, datetime_occured string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(map(tuple, early_answer_revisions(table).collect())) == plain_loop(events)
        assert early_answer_revisions(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_job_on_both_feeds(spark, small_dir):
    found = jobs.early_answer_revisions(spark, small_dir)
    assert sorted(map(tuple, found.collect())) == plain_loop(rows_of(load_events(spark, small_dir)))
    last = {(r.checkout_id, r.click_id) for r in found.collect()}
    assert last == {(r.checkout_id, r.click_id) for r in jobs.first_click_rows(spark, small_dir).collect()}


def test_ranges_hand_the_running_timer_on():
    rng = np.random.default_rng(3)
    for _ in range(300):
        times = np.sort(rng.integers(0, rng.choice([30, 300]), 60))
        opens = np.zeros(60, dtype=bool)
        opens[0] = True
        whole, cuts = timer_starts(times, opens, 10), [0, *sorted(rng.integers(1, 60, 5)), 60]
        running, parts = LONG_AGO, []
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                parts.append(timer_starts(times[low:high], opens[low:high], 10, running))
                latest, last = last_starts(times[low:high], opens[low:high], 10)
                running = [*last, running][np.searchsorted(latest, running)]
                assert running == parts[-1][-1]
        assert (np.concatenate(parts) == whole).all()
