"""Name history and as-of names on hand-made change logs spanning several days."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from trailmark.operators.dimensions import name_as_of, name_history

T1 = datetime(2024, 3, 4, 10, tzinfo=timezone.utc)
T2 = datetime(2024, 3, 4, 18, tzinfo=timezone.utc)
T3 = datetime(2024, 3, 6, 9, tzinfo=timezone.utc)


def _tables(spark):
    profiles = spark.createDataFrame([("u1", "a"), ("u2", "z"), ("u4", None)], "user_id string, user_name string")
    # Made-up change log: a repeated name, a change delivered twice, a same-instant tie, a change with no name.
    changes = spark.createDataFrame([
        (1, "u1", "b", T1), (2, "u1", "b", T1), (2, "u1", "b", T1), (3, "u1", "a", T2),
        (5, "u1", None, T3), (6, "u1", "d", T3), (4, "u1", "c", T3), (7, "u3", "new", T2),
    ], "change_id bigint, user_id string, user_name string, changed_at timestamp")
    return profiles, changes


def _naive(ts):
    return ts.astimezone().replace(tzinfo=None)


def test_name_history(spark):
    profiles, changes = _tables(spark)
    rows = sorted((r["user_id"], r["valid_from"] or datetime.min, r["user_name"] or "", r["valid_to"], r["is_current"])
                  for r in name_history(profiles, changes).collect())
    assert rows == [
        ("u1", datetime.min, "a", _naive(T1), False),
        ("u1", _naive(T1), "b", _naive(T2), False),
        ("u1", _naive(T2), "a", _naive(T3), False),
        ("u1", _naive(T3), "c", _naive(T3), False),
        ("u1", _naive(T3), "d", None, True),
        ("u2", datetime.min, "z", None, True),
        ("u3", _naive(T2), "new", None, True),
        ("u4", datetime.min, "", None, True),
    ]


def test_name_as_of(spark):
    profiles, changes = _tables(spark)
    probes = spark.createDataFrame([
        ("p0", "u1", datetime(2024, 3, 1, tzinfo=timezone.utc)), ("p1", "u1", T1), ("p2", "u1", T2),
        ("p3", "u1", datetime(2024, 3, 5, tzinfo=timezone.utc)), ("p4", "u1", T3), ("p5", "u2", T3),
        ("p6", "u3", T1), ("p7", "u3", T3), ("p8", "u9", T3),
    ], "probe string, user_id string, at timestamp")
    got = {r["probe"]: r["user_name"] for r in name_as_of(probes, profiles, changes, "at").collect()}
    assert got == {"p0": "a", "p1": "b", "p2": "a", "p3": "a", "p4": "d", "p5": "z", "p6": None, "p7": "new",
                   "p8": None}
    assert name_as_of(probes, profiles, changes, "at").filter(F.col("probe").isNull()).count() == 0
