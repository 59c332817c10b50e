"""Approximate, sampled and graph jobs against exact or brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir, duckdb_rows
from trailmark.operators import graphs
from trailmark.plans import expected_sql as sql
from trailmark.plans import jobs


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _exact(base, statement):
    cols, rows = duckdb_rows(base, statement)
    return [dict(zip(cols, r)) for r in rows]


def test_daily_unique_users_within_bounds(spark, base):
    got = {r["day"]: r for r in jobs.approx_daily_unique_users(spark, base).collect()}
    exact = _exact(base, sql.VALID_EVENTS + """
        SELECT CAST(publish_time AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS clicks
        FROM clicks GROUP BY 1""")
    assert len(got) == len(exact)
    for e in exact:
        g = got[e["day"]]
        assert g["clicks"] == e["clicks"]
        assert g["users"] == e["users"] if e["users"] < 100 else abs(g["users"] - e["users"]) <= 0.05 * e["users"]


def test_distinct_products_per_user_within_bounds(spark, base):
    got = {r["user_id"]: r for r in jobs.approx_distinct_products_per_user(spark, base).collect()}
    exact = _exact(base, sql.VALID_EVENTS + """
        SELECT user_id, count(DISTINCT product_id) AS products, count(*) AS clicks FROM clicks GROUP BY 1""")
    assert len(got) == len(exact)
    for e in exact:
        g = got[e["user_id"]]
        assert g["clicks"] == e["clicks"]
        assert g["products"] == e["products"] if e["products"] < 100 else \
            abs(g["products"] - e["products"]) <= 0.05 * e["products"]


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_publish_delay_quantiles_ranks(spark, base):
    got = {(r["feed"], r["day"]): r for r in jobs.publish_delay_quantiles(spark, base).collect()}
    delays = _exact(base, sql.EVENTS + """
        SELECT event_type AS feed, CAST(publish_time AS DATE) AS day,
               CAST(trunc((epoch_us(publish_time) - epoch_us(strptime(datetime_occured, '%Y-%m-%d %H:%M:%S.%g')))
                          / 1000) AS BIGINT) AS d
        FROM events""")
    groups = {}
    for r in delays:
        groups.setdefault((r["feed"], r["day"]), []).append(r["d"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        g = got[key]
        assert g["events"] == len(values)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(values, g[col], q), (key, col)


def test_heavy_hitters_bounds(spark, base):
    got = {r["product_id"]: r["clicks"] for r in jobs.approx_heavy_hitter_products(spark, base).collect()}
    exact = _exact(base, sql.VALID_EVENTS + "SELECT product_id, count(*) AS n FROM clicks GROUP BY 1")
    total = sum(r["n"] for r in exact)
    for r in exact:
        if r["n"] >= 0.01 * total:
            assert r["product_id"] in got
        if r["n"] < 0.009 * total:
            assert r["product_id"] not in got
        if r["product_id"] in got:
            assert r["n"] - 0.001 * total <= got[r["product_id"]] <= r["n"]


def test_session_sample_is_repeatable_and_exact_rows(spark, base):
    a = jobs.sampled_session_audit(spark, base)
    b = jobs.sampled_session_audit(spark, base)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    full = jobs.user_product_sessions(spark, base)
    n = full.count()
    assert a.subtract(full).count() == 0
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5


def test_shared_ip_clusters_match_union_find(spark, base):
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.shared_ip_user_clusters(spark, base).collect()}
    uses = _exact(base, sql.EVENTS.replace("url, user_agent\n  FROM clicks", "url, user_agent, ip_address\n  FROM clicks")
                  .replace("total_amount, NULL, user_agent\n  FROM checkouts", "total_amount, NULL, user_agent, ip_address\n  FROM checkouts")
                  + "SELECT DISTINCT user_id, ip_address FROM events WHERE ip_address IS NOT NULL")
    by_ip = {}
    for r in uses:
        by_ip.setdefault(r["ip_address"], set()).add(r["user_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for users in by_ip.values():
        if len(users) > 50:
            continue
        users = sorted(users)
        for u in users[1:]:
            parent[find(u)] = find(users[0])
    comps = {}
    for u in list(parent):
        comps.setdefault(find(u), set()).add(u)
    want = {}
    for members in comps.values():
        if len(members) >= 2:
            label = str(min(int(m) for m in members))
            for m in members:
                want[m] = (label, len(members))
    assert got == want


def test_pagerank_matches_power_iteration(spark, base):
    got = {r["product_id"]: r["score"] for r in jobs.product_transition_rank(spark, base).collect()}
    edges = [(r["from_product"], r["to_product"], r["transitions"])
             for r in jobs.product_transition_counts(spark, base).collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = x[out == 0].sum()
        flow = m @ np.divide(x, out, out=np.zeros(n), where=out > 0)
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(nxt - x).sum() < 1e-12
        x = nxt
        if done:
            break
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for p, i in idx.items():
        assert abs(got[p] - x[i]) < 1e-8


def test_pagerank_steps_hold_no_names(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("a", "c", 1)], "source string, target string, n int")
    steps, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *a: steps.append(dict(df.dtypes)) or checkpoint(df, *a))
    found = {r.product_id: r.score for r in graphs.pagerank(edges, "source", "target", "n", tolerance=1e-2).collect()}
    assert set(found) == {"a", "b", "c"} and abs(sum(found.values()) - 1) < 1e-9
    assert steps and all("string" not in step.values() for step in steps)
