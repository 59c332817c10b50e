"""Model jobs: one label per user, held-out conversion quality, well-formed recommendations."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trailmark.plans import jobs


def test_every_active_user_gets_one_cluster(spark):
    base = data_dir("sf0.01")
    clusters = jobs.user_behavior_clusters(spark, base)
    users = jobs.sessionize_events(spark, base).select("user_id").distinct()
    assert clusters.count() == clusters.select("user_id").distinct().count() == users.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= set(range(5))


def test_conversion_model_held_out_quality(spark):
    scored = jobs.session_conversion_model(spark, data_dir("sf0.1")).withColumn("_y", F.col("label").cast("double"))
    n = scored.count()
    assert n >= 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_convert", labelCol="_y").evaluate(scored)
    assert auc >= 0.65
    stats = scored.agg(F.avg("p_convert").alias("p"), F.avg("_y").alias("y"), F.min("p_convert").alias("lo"),
                       F.max("p_convert").alias("hi")).first()
    assert abs(stats["p"] - stats["y"]) <= 0.05
    assert 0.0 <= stats["lo"] <= stats["hi"] <= 1.0
    sessions = jobs.user_product_sessions(spark, data_dir("sf0.1"))
    latest = sessions.agg(F.max("session_start")).first()[0]
    assert scored.filter(F.col("session_start") < F.lit(latest) - F.expr("INTERVAL 7 DAYS")).count() == 0


def test_recommendations_are_ranked_per_user(spark):
    recs = jobs.product_recommendations(spark, data_dir("sf0.01"))
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"),
                                           F.count_distinct("product_id").alias("distinct"))
    assert per_user.filter((F.col("n") != F.col("top")) | (F.col("n") > 10) | (F.col("distinct") != F.col("n"))
                           ).count() == 0


def test_conversion_model_parses_the_feeds_once(spark, tiny_dir):
    scored = jobs.session_conversion_model(spark, tiny_dir)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "publish_time" not in plan
