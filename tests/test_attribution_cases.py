"""Hand-made batch cases for first-click attribution.

Notation: ``c1@60`` is click c1 published at second 60, ``k1@60`` a
checkout; ``/2/q`` sets user 2 and product q (defaults 1 and p); ``~5``
sets the payload time to second 5 (default: the publish time).  Expected
results are ``checkout:click`` pairs.  User 100 has no profile.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest

from trailmark.operators import attribution as attr
from trailmark.operators.sessions import SessionSpec, sessionize

BASE = datetime(2024, 3, 4, tzinfo=timezone.utc)
TOKEN = re.compile(r"([ck])(\d+)@([\d.]+)(?:~([\d.]+))?(?:/(\w+)/(\w+))?$")
EVENT_SCHEMA = ("event_type string, message_id string, event_id string, user_id string, product_id string, "
                "publish_time timestamp, datetime_occured string")


def events_from(spark, spec: str):
    rows = []
    for token in spec.split():
        kind, num, at, payload, user, product = TOKEN.match(token).groups()
        published = BASE + timedelta(seconds=float(at))
        occurred = BASE + timedelta(seconds=float(payload if payload is not None else at))
        rows.append(("click" if kind == "c" else "checkout", token, f"{kind}{num}", user or "1", product or "p",
                     published, occurred.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([("1", "ann"), ("2", "bo"), ("12", "cy")], "user_id string, user_name string")


CASES = [
    ("B1 basic match", "c1@0 k1@60", {"k1:c1"}),
    ("B2 earliest click wins", "c1@10 c2@0 c3@20 k1@30", {"k1:c2"}),
    ("B3 only the first checkout", "c1@0 c2@1 k1@2 c3@3 k2@4", {"k1:c1"}),
    ("B4 no checkout", "c1@0", set()),
    ("B5 no click", "k1@0", set()),
    ("B6 click after checkout", "k1@0 c1@60", {"k1:c1"}),
    ("B7 just inside the gap", "c1@0 k1@3599.999999", {"k1:c1"}),
    ("B8 exactly one gap apart", "c1@0 k1@3600", set()),
    ("B9 chain longer than the gap", "c1@0 c2@3000 c3@6000 k1@9000", {"k1:c1"}),
    ("B10 feeds bridge each other", "c1@0 k1@3000 c2@6000 k2@9000", {"k1:c1"}),
    ("B11 two sessions on one key", "c1@0 k1@10 c2@8000 k2@8010", {"k1:c1", "k2:c2"}),
    ("B12 different product", "c1@0 k1@10/1/q", set()),
    ("B13 different user", "c1@0 k1@10/2/p", set()),
    ("B14 payload time picks the first event", "c1@20~15 c2@25~5 k1@30", {"k1:c2"}),
    ("B15 publish time picks the session", "c1@9000~0 k1@9010", {"k1:c1"}),
    ("B16 tie broken by id", "c2@0 c1@0 k1@10", {"k1:c1"}),
    ("B17 no key collision", "c1@0/1/23 k1@10/12/3", set()),
    ("B18 redelivery gives one row", "c1@0 c1@0 k1@10 k1@10", {"k1:c1"}),
    ("B19 unknown user keeps the row", "c1@0/100/p k1@10/100/p", {"k1:c1"}),
]


@pytest.mark.parametrize("name,spec,expected", CASES, ids=[c[0].split()[0] for c in CASES])
def test_first_click_cases(spark, users, name, spec, expected):
    rows = attr.first_click_attribution(events_from(spark, spec), users).collect()
    assert {f"{r['checkout_id']}:{r['click_id']}" for r in rows} == expected
    assert len(rows) == len(expected)


def test_unknown_user_has_null_name(spark, users):
    rows = attr.first_click_attribution(events_from(spark, "c1@0/100/p k1@10/100/p"), users).collect()
    assert rows[0]["user_name"] is None and rows[0]["user_id"] == "100"


@pytest.mark.parametrize("chunk", [3600, 600, 1, 0.5])
def test_chunk_length_does_not_change_sessions(spark, chunk):
    spec_text = "c1@0 k1@3000 c2@6000 k2@9000 c3@12599.999999 c4@16200 k3@16200 c5@99999"
    events = events_from(spark, spec_text)
    default = sorted(map(tuple, sessionize(events, SessionSpec()).select("event_id", "session_start").collect()))
    chunked = sorted(map(tuple, sessionize(events, SessionSpec(chunk_seconds=chunk))
                         .select("event_id", "session_start").collect()))
    assert chunked == default
    starts = {r[0]: r[1] for r in default}
    assert starts["c1"] == starts["c3"]
    assert starts["c4"] == starts["k3"] != starts["c3"]


def test_hot_key_sessions_match_sorted_scan(spark):
    # Made-up skew: one (user, product) key holds most events, spread over many chunks.
    import random

    rnd = random.Random(5)
    t = 0.0
    tokens = []
    for i in range(3000):
        t += rnd.choice([1, 30, 600, 3599, 3600, 5000])
        tokens.append(f"{'c' if i % 3 else 'k'}{i}@{t}")
    tokens += [f"c{9000 + i}@{i * 700.0}/9/z" for i in range(50)]
    events = events_from(spark, " ".join(tokens))
    got = {r["event_id"]: r["session_start"] for r in sessionize(events, SessionSpec()).collect()}
    rows = sorted(events.collect(), key=lambda r: (r["user_id"], r["product_id"], r["publish_time"]))
    want, prev, start = {}, None, None
    for r in rows:
        key = (r["user_id"], r["product_id"])
        if prev is None or prev[0] != key or (r["publish_time"] - prev[1]).total_seconds() >= 3600:
            start = r["publish_time"]
        want[r["event_id"]] = start
        prev = (key, r["publish_time"])
    assert got == want


def _parsed(spark, spec: str, kind: str):
    rows = []
    for i, token in enumerate(spec.split()):
        k, num, at, payload, user, product = TOKEN.match(token).groups()
        published = BASE + timedelta(seconds=float(at))
        occurred = BASE + timedelta(seconds=float(payload if payload is not None else at))
        rows.append((f"{token}#{i}", published, f"{k}{num}", user or "1", product or "p",
                     occurred.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]))
    return spark.createDataFrame(rows, f"message_id string, publish_time timestamp, {kind}_id string, "
                                       "user_id string, product_id string, datetime_occured string")


LOOKBACK_CASES = [
    ("both ends included", "c1@0 c2@3600", "k1@3600", {"k1": ("c1", 3600000)}),
    ("one microsecond too early", "c1@0", "k1@3600.000001", {}),
    ("earliest payload wins", "c1@100~50 c2@200~10", "k1@300", {"k1": ("c2", 100000)}),
    ("click after checkout ignored", "c1@400", "k1@300", {}),
    ("other key ignored", "c1@100/2/p", "k1@300", {}),
    ("retry keeps earliest copy", "c1@100 c2@3000", "k1@3650 k1@9000", {"k1": ("c1", 3550000)}),
]


@pytest.mark.parametrize("name,clicks,checkouts,expected", LOOKBACK_CASES, ids=[c[0] for c in LOOKBACK_CASES])
@pytest.mark.parametrize("pieces", [1, 60])
def test_lookback_cases(spark, name, clicks, checkouts, expected, pieces):
    got = attr.lookback_attribution(_parsed(spark, clicks, "click"), _parsed(spark, checkouts, "checkout"),
                                    pieces=pieces).collect()
    assert {r["checkout_id"]: (r["click_id"], r["lag_ms"]) for r in got} == expected


@pytest.mark.parametrize("pieces", [1, 4, 60])
def test_lookback_hot_key_matches_brute_force(spark, pieces):
    import random

    rnd = random.Random(pieces)
    clicks = " ".join(f"c{i}@{rnd.uniform(0, 30000):.6f}~{rnd.uniform(0, 30000):.3f}" for i in range(400))
    checkouts = " ".join(f"k{i}@{rnd.uniform(0, 30000):.6f}" for i in range(150))
    c, k = _parsed(spark, clicks, "click"), _parsed(spark, checkouts, "checkout")
    got = {r["checkout_id"]: r["click_id"] for r in attr.lookback_attribution(c, k, pieces=pieces).collect()}
    cl = c.collect()
    want = {}
    for ck in k.collect():
        t = ck["publish_time"]
        cands = [x for x in cl if t - timedelta(seconds=3600) <= x["publish_time"] <= t]
        if cands:
            want[ck["checkout_id"]] = min(cands, key=lambda x: (x["datetime_occured"], x["click_id"]))["click_id"]
    assert got == want
