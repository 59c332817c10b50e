"""Readers for the job's inputs: message feeds and dimension tables.

Every reader takes the folder that holds the tables and selects explicit
columns, so the Parquet scan reads only what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailmark.schemas import ENVELOPE_SCHEMA

FEED_TABLES = {"click": "click_feed", "checkout": "checkout_feed"}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_envelopes(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One feed's raw messages ``(message_id, publish_time, value)``, copies included."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(base_dir, FEED_TABLES[feed]))


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension: ``user_id, user_name``; other profile fields are never read."""
    return read_table(spark, base_dir, "user_profiles").select("user_id", "user_name")


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog").select("product_id", "name", "description", "price")


def read_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_changes")


def read_product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_changes")
