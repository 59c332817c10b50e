"""Products' list prices over time, and how visitors convert under each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.sequences import last_seen, with_neighbours


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """(product_id, valid_from, price): each price a product has had, from when on; null is from the beginning.

    Of several changes at one instant that of the largest ``change_id`` holds.
    A change to the price already in force starts nothing new.
    """
    listed = products.select("product_id", F.lit(None).cast("timestamp").alias("valid_from"), "price")
    changed = (changes.filter("price is not null").groupBy("product_id", F.col("changed_at").alias("valid_from"))
               .agg(F.max_by("price", "change_id").alias("price")))
    prices = with_neighbours(listed.filter("price is not null").unionByName(changed), "product_id", [F.col("valid_from")], ["price"])
    return prices.filter("not _prev_exists or _prev_price != price").select("product_id", "valid_from", "price")


def price_change_effect(sessions: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per price change of a product: sessions with a click, and those that bought, under the old and the new price.

    A session counts under the price in force when it starts.  Prices and
    sessions are put in one order of time per product and each session takes
    the last price before it, so no session meets more than one price and a
    popular product spreads over many tasks.
    """
    starts = price_history(products, changes).select(
        "product_id", F.col("valid_from").alias("at"), F.lit(0).alias("side"), F.struct("valid_from", "price").alias("period"))
    visits = sessions.filter("click_count > 0").select(
        "product_id", F.col("session_start").alias("at"), F.lit(1).alias("side"), (F.col("checkout_count") > 0).alias("bought"))
    seen = last_seen(starts.unionByName(visits, allowMissingColumns=True), "product_id", [F.col("at"), F.col("side")], "period", "current")
    periods = (seen.filter("current is not null").groupBy("product_id", "current")
               .agg(F.count_if(F.col("side") == 1).alias("sessions"), F.count_if("bought").alias("converted"))
               .select("product_id", "current.*", "sessions", "converted"))
    pairs = with_neighbours(periods, "product_id", [F.col("valid_from")], ["price", "sessions", "converted"]).filter("_prev_exists")
    return pairs.select(
        "product_id", F.col("valid_from").alias("changed_at"), F.col("_prev_price").alias("old_price"), F.col("price").alias("new_price"),
        F.col("_prev_sessions").alias("sessions_before"), F.col("_prev_converted").alias("converted_before"),
        F.try_divide("_prev_converted", "_prev_sessions").alias("rate_before"),
        F.col("sessions").alias("sessions_after"), F.col("converted").alias("converted_after"), F.try_divide("converted", "sessions").alias("rate_after"))
