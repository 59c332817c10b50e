"""Message validation, strict mode, the attribution table and restartable ingestion."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from trailmark.operators.dimensions import upsert_snapshot
from trailmark.operators.parse import annotate_messages, parse_events, reject_messages
from trailmark.schemas import CLICK

T0 = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
GOOD = {"click_id": "c1", "user_id": 7, "product_id": "p", "datetime_occured": "2024-03-04 12:00:00.000"}


def _envelopes(spark, bodies):
    rows = [(f"m{i}", T0, b if isinstance(b, bytes) else json.dumps(b).encode()) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, value binary")


REASONS = [
    (b"\xff\xfe{}", "invalid_utf8"),
    (b"{bad", "invalid_json"),
    (b"", "invalid_json"),
    (b"{'click_id': 'c1'}", "invalid_json"),
    (json.dumps(GOOD).encode() + b" trailing", "invalid_json"),
    (json.dumps(GOOD).encode() * 2, "invalid_json"),
    (json.dumps(GOOD).encode() + b"}", "invalid_json"),
    (json.dumps(GOOD).encode() + b", 1", "invalid_json"),
    (json.dumps(GOOD).encode() + b',"end"] junk', "invalid_json"),
    (json.dumps(GOOD).encode() + b"] junk", "invalid_json"),
    (b"[1] x", "invalid_json"),
    (b"12 abc", "invalid_json"),
    ({**GOOD, "user_id": 7.0}, "bad_type"),
    (b"[1]", "not_object"),
    (b"null", "not_object"),
    (b'"ping"', "not_object"),
    ({**GOOD, "click_id": None}, "missing_field"),
    ({k: v for k, v in GOOD.items() if k != "product_id"}, "missing_field"),
    ({**GOOD, "price": "x"}, "bad_type"),
    ({**GOOD, "price": "9.99"}, "bad_type"),
    ({**GOOD, "user_id": 7.5}, "bad_type"),
    ({**GOOD, "url": 12}, "bad_type"),
    (GOOD, None),
    ({**GOOD, "price": 12, "referrer": "x", "url": None}, None),
    ({**GOOD, "user_id": "7"}, None),
]


@pytest.mark.parametrize("body,reason", REASONS)
def test_reject_reasons(spark, body, reason):
    got = annotate_messages(_envelopes(spark, [body]), CLICK).select("reason").first()["reason"]
    assert got == reason


def test_user_id_text_and_integer_are_one_key(spark):
    rows = parse_events(_envelopes(spark, [GOOD, {**GOOD, "user_id": "7"}]), CLICK).collect()
    assert {r["user_id"] for r in rows} == {"7"}


def test_strict_mode_fails_on_bad_message(spark):
    env = _envelopes(spark, [GOOD, b"{bad"])
    with pytest.raises(PySparkException):
        parse_events(env, CLICK, strict=True).collect()
    with pytest.raises(PySparkException):
        reject_messages(env, CLICK, strict=True).collect()


def test_price_number_becomes_double_and_absent_fields_null(spark):
    row = parse_events(_envelopes(spark, [{**GOOD, "price": 12}]), CLICK).first()
    assert row["price"] == 12.0 and row["url"] is None and row["product"] is None


def test_upsert_of_one_field_keeps_others(spark):
    base = spark.createDataFrame([("p1", "Lamp", "desc", 10)], "product_id string, name string, "
                                 "description string, price int")
    changes = spark.createDataFrame([(1, "p1", None, None, 12, T0)], "change_id bigint, product_id string, "
                                    "name string, description string, price int, changed_at timestamp")
    rows = upsert_snapshot(base, changes, "product_id", ("name", "description", "price")).collect()
    assert len(rows) == 1
    assert (rows[0]["name"], rows[0]["description"], rows[0]["price"]) == ("Lamp", "desc", 12)


def _rows(spark, ids):
    return spark.createDataFrame([(i, f"c{i}", "7", "t1", "t2", None) for i in ids],
                                 "checkout_id string, click_id string, user_id string, checkout_time string, "
                                 "click_time string, user_name string")


def _feed_files(root: str, batches: list[list[tuple[str, bytes]]]) -> str:
    folder = os.path.join(root, "feed")
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                        ("value", pa.binary())])
    existing = len(os.listdir(folder))
    for i, batch in enumerate(batches, start=existing):
        cols = [[m for m, _ in batch], [T0] * len(batch), [v for _, v in batch]]
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.table(cols, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_kafka_records_map_to_envelopes(spark):
    from trailmark.streaming.sources import kafka_envelopes

    # Made-up records in the Kafka source's column layout.
    records = spark.createDataFrame(
        [("clicks", 3, 41, T0, json.dumps(GOOD).encode()), ("clicks", 3, 41, T0, json.dumps(GOOD).encode())],
        "topic string, partition int, offset long, timestamp timestamp, value binary")
    env = kafka_envelopes(records)
    assert env.columns == ["message_id", "publish_time", "value"]
    rows = parse_events(env, CLICK).collect()
    assert [(r["message_id"], r["click_id"]) for r in rows] == [("clicks:3:41", "c1")]
