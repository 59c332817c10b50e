"""Dimension maintenance: upserts from change logs, name history, as-of lookups.

Change logs may deliver a change twice and carry fields that were not
supplied as NULL.  "Latest" orders changes by ``changed_at`` and then by the
larger ``change_id``; a base snapshot counts as older than every change.
Latest-wins per field is a ``max(struct(changed_at, change_id, value))`` over
the changes that supply the field, an aggregate Spark combines per task, so
repeated changes and busy keys cost no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.sequences import last_seen, with_neighbours


def upsert_snapshot(base: DataFrame, changes: DataFrame, key: str, fields: tuple[str, ...],
                    time_col: str = "changed_at", order_col: str = "change_id") -> DataFrame:
    """New snapshot: one row per key of ``base`` or ``changes``.

    Each field takes the value of the latest change that supplies it
    (non-null), else the base value.  ``last_changed_at`` is the key's latest
    change time, NULL when it has none.
    """
    latest = [
        F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(time_col), F.col(order_col), F.col(f).alias("v"))))
        .alias(f"_{f}")
        for f in fields
    ]
    summary = changes.groupBy(key).agg(F.max(time_col).alias("last_changed_at"), *latest)
    merged = base.select(key, *[F.col(f).alias(f"_base_{f}") for f in fields]).join(summary, key, "full_outer")
    return merged.select(
        key,
        *[F.coalesce(F.col(f"_{f}.v"), F.col(f"_base_{f}")).alias(f) for f in fields],
        "last_changed_at",
    )


def name_history(profiles: DataFrame, changes: DataFrame, key: str = "user_id",
                 field: str = "user_name") -> DataFrame:
    """Slowly changing rows ``(key, valid_from, name, valid_to, is_current)``.

    Versions are the profile row (``valid_from`` NULL) and each distinct
    change that supplies a name, ordered by ``valid_from`` then change id.
    A version repeating the previous name is merged into it.  Neighbouring
    versions come from ``operators.sequences``, so a key with many changes is
    spread over balanced range partitions.
    """
    base = profiles.select(key, F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("long").alias("_order"), F.col(field))
    supplied = (changes.filter(F.col(field).isNotNull())
                .select(key, F.col("changed_at").alias("valid_from"), F.col("change_id").alias("_order"),
                        F.col(field))
                .distinct())
    versions = base.unionByName(supplied)
    order = [F.col("valid_from"), F.col("_order")]
    with_prev = with_neighbours(versions, key, order, [field], "prev")
    kept = with_prev.filter(~F.col("_prev_exists") | ~F.col(f"_prev_{field}").eqNullSafe(F.col(field)))
    kept = kept.select(key, "valid_from", "_order", field)
    with_next = with_neighbours(kept, key, order, ["valid_from"], "next")
    return with_next.select(key, "valid_from", F.col(field), F.col("_next_valid_from").alias("valid_to"),
                            (~F.col("_next_exists")).alias("is_current"))


def name_as_of(rows: DataFrame, profiles: DataFrame, changes: DataFrame, time_col: str,
               key: str = "user_id", field: str = "user_name") -> DataFrame:
    """Add ``field`` as it stood at each row's ``time_col``.

    The value is the latest change supplying it at or before the time, else
    the profile value.  It is an as-of join written as a union ordered per
    key: each row takes the last change seen before it (changes sort before
    rows at the same instant).  The ordering runs over balanced range
    partitions with a carry between them, so neither a busy key nor a
    product of rows and changes ever lands in one task.
    """
    probe_cols = rows.columns
    probes = rows.select(
        F.struct(*probe_cols).alias("_row"), F.col(key).alias("_k"), F.col(time_col).alias("_t"),
        F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_order"),
        F.lit(None).cast("string").alias("_v"))
    updates = (changes.filter(F.col(field).isNotNull())
               .select(F.lit(None).cast(probes.schema["_row"].dataType).alias("_row"), F.col(key).alias("_k"),
                       F.col("changed_at").alias("_t"), F.lit(0).alias("_side"),
                       F.col("change_id").alias("_order"), F.col(field).alias("_v")))
    both = probes.unionByName(updates)
    seen = last_seen(both, "_k", [F.col("_t"), F.col("_side"), F.col("_order")], "_v", "_asof").filter(
        F.col("_side") == 1)
    with_base = seen.join(profiles.select(F.col(key).alias("_k"), F.col(field).alias("_base")), "_k", "left")
    return with_base.select("_row.*", F.coalesce(F.col("_asof"), F.col("_base")).alias(field))
