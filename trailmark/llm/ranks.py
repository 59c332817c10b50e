"""Running totals within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Parts into which a group's order is cut; each is sorted on its own.
PARTS = 1024


def even_part(key: Column) -> Column:
    """One of PARTS consecutive ranges of ``shuffled(key)``, all about equally full."""
    return F.shiftright(shuffled(key), 63 - 10).cast("int")


def shuffled(key: Column) -> Column:
    """A number from 0 to 2**63 - 1 that orders keys at random, the same way every time."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("order"), key), 1)


def running_total(rows: DataFrame, groups: list[str], value: Column, part: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``part``, then ``order``.  Only the rows of one part
    are sorted together; the parts' sums are added up in a table with one row
    for each group and part.  Null groups are groups like others.
    """
    keyed = rows.withColumn("_part", part).withColumn("_value", value.cast("bigint"))
    key = F.struct(*groups, "_part") if groups else F.struct("_part")
    keyed = keyed.withColumn("_key", key)
    sums = keyed.groupBy("_key").agg(F.sum("_value").alias("_sum"))
    group = [F.col(f"_key.{g}") for g in groups] or [F.lit(0)]
    before = Window.partitionBy(*group).orderBy("_key._part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_key", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, "_key").withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_key", "_part", "_value", "_start", "_inside"))
