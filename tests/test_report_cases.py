"""Reports on hand-made inputs, checked against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from trailmark.operators.reports import payload_time_late_events

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)
SCHEMA = ("event_type string, message_id string, event_id string, publish_time timestamp, "
          "datetime_occured string")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_late_events_in_a_burst_match_brute_force(spark, partitions):
    # Made-up burst: most events share one publish second, payload times jump around.
    rnd = random.Random(partitions)
    rows = []
    for i in range(600):
        published = T0 + timedelta(seconds=0 if i % 10 else rnd.randint(0, 50_000),
                                   microseconds=rnd.choice([0, 1, 2]))
        payload = T0 + timedelta(seconds=rnd.randint(-20_000, 60_000))
        rows.append((rnd.choice(["click", "checkout"]), f"m{rnd.randint(0, 300):04d}", f"e{i}", published,
                     payload.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    events = spark.createDataFrame(rows, SCHEMA)
    got = {(r["event_type"], r["message_id"]): r["lateness_ms"]
           for r in payload_time_late_events(events, partitions=partitions).collect()}

    def micros(text):
        return int((datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc) - T0)
                   / timedelta(microseconds=1))

    ordered = sorted(rows, key=lambda r: (r[3], r[1], 0 if r[0] == "checkout" else 1))
    want, best = {}, None
    for r in ordered:
        p = micros(r[4])
        if best is not None and p < best - 3_600_000_000:
            want[(r[0], r[1])] = (best - p) // 1000
        best = p if best is None else max(best, p)
    assert got == want


def test_retry_latency_counts_retries_by_first_publication_day(spark):
    from trailmark.operators.reports import retry_latency

    # Made-up status rows: event "a" has retries 0 s, 30 s and 3 days after its first copy;
    # "b" has none; "c" is first published just before midnight and retried after it;
    # the rejected message and the null event id of a reject are ignored.
    day = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [
        ("click", "1", day + timedelta(hours=1), "valid", "a"),
        ("click", "2", day + timedelta(hours=1), "valid", "a"),
        ("click", "3", day + timedelta(hours=1, seconds=30), "valid", "a"),
        ("click", "4", day + timedelta(days=3, hours=1), "valid", "a"),
        ("click", "5", day + timedelta(hours=2), "valid", "b"),
        ("click", "6", day + timedelta(hours=23, minutes=59), "valid", "c"),
        ("click", "7", day + timedelta(days=1, minutes=1), "valid", "c"),
        ("click", "8", day + timedelta(hours=3), "bad_type", None),
        ("checkout", "9", day + timedelta(hours=1), "valid", "a"),
    ]
    status = spark.createDataFrame(rows, "feed string, message_id string, publish_time timestamp, "
                                         "status string, event_id string")
    got = {(r["feed"], str(r["day"])): r.asDict() for r in retry_latency(status).collect()}
    assert set(got) == {("click", "2024-03-04"), ("checkout", "2024-03-04")}
    click = got[("click", "2024-03-04")]
    assert (click["events"], click["retried_events"], click["retries"]) == (3, 2, 4)
    assert [click[k] for k in ("within_1s", "within_1m", "within_1h", "within_1d", "within_2d")] == [1, 2, 3, 3, 3]
    assert click["max_retry_delay_ms"] == 3 * 86400 * 1000.0
    checkout = got[("checkout", "2024-03-04")]
    assert (checkout["events"], checkout["retries"], checkout["max_retry_delay_ms"]) == (1, 0, None)


def test_session_state_forecast_matches_a_sweep(spark):
    from trailmark.operators.reports import session_state_forecast

    # Made-up events of three keys; "hot" holds most of them in one long session.
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        key = rnd.choice(["hot"] * 6 + ["a", "b"])
        step = rnd.randint(0, 1800) if key == "hot" else rnd.randint(0, 20_000)
        rows.append((key, "p", i, step))
    times, by_key = [], {}
    for key, product, i, step in rows:
        by_key[key] = by_key.get(key, 0) + step
        times.append((key, product, T0 + timedelta(seconds=by_key[key])))
    events = spark.createDataFrame(times, "user_id string, product_id string, publish_time timestamp")
    got = {(r["delay_seconds"], r["hour_start"].replace(tzinfo=timezone.utc) if r["hour_start"].tzinfo is None
            else r["hour_start"]): r["open_at_end"]
           for r in session_state_forecast(events, delays=(0, 7200)).collect()}

    sessions = []
    for key in by_key:
        ts = sorted(t for k, _, t in times if k == key)
        start = last = ts[0]
        for t in ts[1:]:
            if t - last >= timedelta(hours=1):
                sessions.append((start, last + timedelta(hours=1)))
                start = t
            last = t
        sessions.append((start, last + timedelta(hours=1)))
    for (delay, hour), open_at_end in got.items():
        end = hour.astimezone(timezone.utc) + timedelta(hours=1)
        want = sum(1 for s, e in sessions if s < end <= e + timedelta(seconds=delay))
        assert open_at_end == want, (delay, hour)
