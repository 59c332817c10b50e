"""Streaming attribution over hand-made micro-batches.

Each micro-batch is one Parquet file per feed (empty when a feed has nothing),
read one file per trigger.  Notation as in the batch cases: ``c1@60`` is
click c1 published at second 60, ``k1@60`` a checkout, ``/2/q`` sets user and
product.  Streams end with a far-future click and checkout on two unused
keys, which moves the watermark past every session.
"""

from __future__ import annotations

import json
import os
import random
import re
import tempfile
import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from trailmark.plans.jobs import stream_late_event_capture
from trailmark.streaming.open_sessions import EVENT_COLUMNS, OpenSessions, Session, add_events

BASE = datetime(2024, 3, 4, tzinfo=timezone.utc)
TOKEN = re.compile(r"([ck])(\d+)@([\d.]+)(?:/(\w+)/(\w+))?$")
ENVELOPE = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                      ("value", pa.binary())])
FLUSH = "c901@1000000/98/z k902@1000000/99/z"


def _write_batches(root: str, batches: list[str], start_index: int = 0) -> tuple[str, str]:
    clicks, checkouts = os.path.join(root, "clicks"), os.path.join(root, "checkouts")
    os.makedirs(clicks, exist_ok=True)
    os.makedirs(checkouts, exist_ok=True)
    for i, spec in enumerate(batches, start=start_index):
        rows = {"c": [], "k": []}
        for token in spec.split():
            kind, num, at, user, product = TOKEN.match(token).groups()
            t = BASE + timedelta(seconds=float(at))
            body = {f"{'click' if kind == 'c' else 'checkout'}_id": f"{kind}{num}", "user_id": int(user or 1),
                    "product_id": product or "p", "datetime_occured": t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]}
            rows[kind].append((f"{token}#{i}", t, json.dumps(body).encode()))
        for kind, folder in (("c", clicks), ("k", checkouts)):
            cols = list(zip(*rows[kind])) if rows[kind] else [[], [], []]
            path = os.path.join(folder, f"batch-{i:04d}.parquet")
            pq.write_table(pa.table([list(c) for c in cols], schema=ENVELOPE), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return clicks, checkouts


def _panes(spark, table: str) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for r in spark.table(table).collect():
        out.setdefault(r["batch_id"], []).append(f"{r['checkout_id']}:{r['click_id']}")
    return {b: sorted(v) for b, v in out.items()}


STREAM_CASES = [
    ("S1", ["c1@0 k1@10", "c2@20"], {0: ["k1:c1"], 1: ["k1:c1"]}, ["k1:c1"]),
    ("S2", ["c2@100 k1@110", "c1@50"], {0: ["k1:c2"], 1: ["k1:c1"]}, ["k1:c1"]),
    ("S3", ["c1@0 k1@10 c2@6000 k2@6010", "c3@3000"], {0: ["k1:c1", "k2:c2"], 1: ["k1:c1"]}, ["k1:c1"]),
    ("S4", ["c1@0", "k1@10"], {1: ["k1:c1"]}, ["k1:c1"]),
]


class CountedState:
    """A bucket's state and timers in memory, which counts the calls that Spark would send to its state store."""

    def __init__(self):
        self.calls, self.maps, self.values, self.timers = 0, {}, {}, set()

    def _called(self, result=None):
        self.calls += 1
        return result

    def getMapState(self, name, *schemas):
        kept = self.maps.setdefault(name, {})
        return SimpleNamespace(getValue=lambda k: self._called(kept.get(k)), updateValue=lambda k, v: self._called(kept.update({k: v})),
                               removeKey=lambda k: self._called(kept.pop(k, None)), clear=lambda: self._called(kept.clear()), iterator=lambda: self._called(iter([*kept.items()])))

    def getValueState(self, name, schema):
        return SimpleNamespace(get=lambda: self._called(self.values.get(name)), update=lambda v: self._called(self.values.update({name: v})),
                               clear=lambda: self._called(self.values.pop(name, None)))

    def registerTimer(self, at):
        self._called(self.timers.add(at))


def _bucket(gap_seconds: int):
    """Two functions that give a bucket's processor a micro-batch ``{(user, product): seconds}`` of clicks, or its timers, at a watermark."""
    state, processor = CountedState(), OpenSessions(gap_seconds * 1_000_000)
    processor.init(state)
    clock = lambda watermark: SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark * 1000)

    def batch(watermark: int, clicks: dict) -> None:
        frame = pd.DataFrame([(*key, "click", f"c{at}", str(at), at * 1_000_000) for key, at in clicks.items()], columns=EVENT_COLUMNS)
        list(processor.handleInputRows((0,), iter([frame]), clock(watermark)))

    def timers(watermark: int) -> None:
        for at in [t for t in state.timers if t <= watermark * 1000]:
            list(processor.handleExpiredTimer((0,), clock(watermark), None))
            state.timers.remove(at)

    return state, batch, timers


def test_new_sessions_take_one_call_each_and_close_together():
    state, batch, timers = _bucket(gap_seconds=10)
    batch(0, {(str(user), "p"): 100 + user % 7 for user in range(500)})
    assert len(state.maps["sessions"]) == 500 and state.calls <= 510
    timers(200)
    assert not state.maps["sessions"] and not state.values and not state.timers and state.calls <= 520


def test_closed_sessions_are_ignored_at_once_and_removed_later():
    state, batch, timers = _bucket(gap_seconds=10)
    start = lambda user: [s[0] // 1_000_000 for s in state.maps["sessions"][user, "p"][0]]
    batch(0, {("1", "p"): 100, ("2", "p"): 100, ("3", "p"): 109})
    timers(105)
    batch(105, {("3", "p"): 118})
    timers(111)
    # The first session of user 1 ended at 110.
    batch(111, {("1", "p"): 109})
    assert start("1") == [109] and start("2") == [100] and start("3") == [109]
    timers(116)
    assert [*state.maps["sessions"]] == [("1", "p"), ("3", "p")]


def test_merging_step_by_step_equals_sorting_all_events():
    rng = random.Random(1)
    for _ in range(200):
        gap, events = 10, [(rng.randrange(200), rng.choice("ck"), (str(rng.randrange(9)), f"e{i}")) for i in range(30)]
        stored = []
        for at, kind, stamp in events:
            add_events(stored, [Session(at, at + gap, stamp if kind == "c" else None, stamp if kind == "k" else None)])
        expected, last = [], None
        for at, kind, stamp in sorted(events):
            if last is None or at - last >= gap:
                expected.append([at, None, {"c": [], "k": []}])
            expected[-1][1] = at + gap
            expected[-1][2][kind].append(stamp)
            last = at
        assert [(s.start, s.end, s.click, s.checkout) for s in stored] == [
            (start, end, min(of["c"], default=None), min(of["k"], default=None)) for start, end, of in expected]


def test_late_events_do_not_depend_on_the_number_of_batches(spark):
    rng, root = random.Random(4), tempfile.mkdtemp(prefix="run-latejob-", dir="/tmp")
    times = {kind: [at + (rng.randrange(-20000, 0) if rng.random() < 0.2 else 0) for at in range(30000, 90000, step)] for kind, step in (("c", 1000), ("k", 1700))}
    feeds = _write_batches(root, [" ".join(f"{kind}{i}@{at}/{i}/x" for kind, own in times.items() for i, at in enumerate(own))])
    for path, name in zip(feeds, ("click_feed", "checkout_feed")):
        spark.read.parquet(path).write.parquet(f"{root}/{name}.parquet")
    late, latest = [], {}
    for _, name, i, kind, at in sorted((i / len(own), {"c": "click", "k": "checkout"}[kind], i, kind, at) for kind, own in times.items() for i, at in enumerate(own)):
        order = min(latest.values()) if len(latest) == 2 else None
        if order is not None and at + 3600 <= order:
            late.append(f"{kind}{i}")
        latest[kind] = max(latest.get(kind, 0), at)
    assert len(late) > 5
    for steps in (1, 7, 30):
        assert sorted(r.event_id for r in stream_late_event_capture(spark, root, steps).collect()) == sorted(late)
