"""Interleaving sources by target weights with Pfair scheduling.

A source of weight w may place its k-th piece of text (from 0) from slot
floor(k / w) on and has to place it before slot ceil((k + 1) / w).  For two
sources, the rule of the earliest deadline has a closed form: after n slots the
first has had n * w pieces, rounded.  More sources are split in two again and
again, down a binary tree over their weights, and each split schedules its two
sides in the turns it gets itself.  So the slot of any piece follows from its
number and its source's path through the tree.  No schedule is written out or
repeated, and weights hold to a billionth of their sum, so that small sources
too get what they are worth.

Every split adds half a piece to the deviation at most, and passes on only a
side's share of what it got.  Sources of like weight stand together in the
tree, which keeps the sum small: under one and a quarter pieces in trials with
even, random and very unequal weights.  A piece is half a block, so that each
source stays within one block of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.columns import with_own_columns
from trailmark.llm.ranks import PARTS, even_part, running_total, shuffled
from trailmark.runtime import saved

# Weights are counted in whole units, of which their sum has this many; every source gets one at least.
UNIT = 1 << 30
# Binary digits of a source's place on the line of all weights, twice as fine as the units.
DIGITS = 33


def _weights(sizes: DataFrame, exponent: float, factors: dict[str, float] | None) -> DataFrame:
    """(source, weight): ``factor * size ** exponent``."""
    factor = F.lit(1.0)
    for name, value in (factors or {}).items():
        factor = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(factor)
    return sizes.select("source", (factor * F.pow(F.col("size").cast("double"), F.lit(exponent))).alias("weight"))


def _units(weights: DataFrame) -> DataFrame:
    """(source, units, middle): weights as whole units, and twice the middle of each source's range among all units."""
    total, n = weights.agg(F.sum("weight"), F.count(F.lit(1))).first()
    share = F.col("weight") / total if total else F.lit(1 / max(n, 1))
    rows = weights.select("source", F.greatest(F.round(share * UNIT).cast("bigint"), F.lit(1).cast("bigint")).alias("units"))
    # Heavy sources come first, in classes of powers of two; each class is sorted in parts.
    key = F.struct("source")
    part = -F.floor(F.log2("units")).cast("int") * PARTS + even_part(key)
    placed = running_total(rows, [], F.col("units"), part, [shuffled(key), F.col("source")], "before")
    return placed.select("source", "units", (2 * F.col("before") + F.col("units")).alias("middle"))


def source_schedule(sizes: DataFrame, exponent: float, factors: dict[str, float] | None = None) -> DataFrame:
    """(source, splits): the splits above each source, innermost first, as (whole, own, shift).

    ``whole`` are the units below the split and ``own`` those of the source's
    side, which has had ``(n * own + shift - 1) div whole`` of the first n turns.
    """
    rows = saved(_units(saved(_weights(sizes, exponent, factors), "weights")), "places")
    steps = (rows.select("source", "units", "middle", F.explode(F.sequence(F.lit(1), F.lit(DIGITS))).alias("left"))
             .select("source", "units", F.struct(F.col("left"), F.expr("shiftright(middle, left)").alias("range")).alias("node"),
                     F.expr("shiftright(middle, left - 1) % 2 = 1").alias("upper")))
    nodes = (steps.groupBy("node").agg(F.sum("units").alias("whole"), F.sum(F.when(F.col("upper"), F.col("units")).otherwise(0)).alias("above"))
             .filter("above > 0 and above < whole"))
    half = F.expr("whole div 2")
    split = F.struct(F.col("node.left").alias("left"), F.col("whole"), F.when(F.col("upper"), F.col("above")).otherwise(F.col("whole") - F.col("above")).alias("own"),
                     F.when(F.col("upper"), F.col("whole") - half).otherwise(half + 1).alias("shift"))
    paths = (steps.join(saved(nodes, "splits"), "node").groupBy(F.struct("source").alias("key"))
             .agg(F.array_sort(F.collect_list(split)).alias("splits")))
    return (rows.select("source", F.struct("source").alias("key")).join(paths, "key", "left")
            .select("source", F.coalesce("splits", F.array().cast(paths.schema["splits"].dataType)).alias("splits")))


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                exponent: float = 0.7, factors: dict[str, float] | None = None, block_bytes: int = 1 << 20) -> DataFrame:
    """``documents`` with their place in the mix: (mix_lane, mix_block, mix_slot, mix_offset).

    Sorting by (mix_slot, mix_offset) gives the mix; ``mix_lane`` numbers the sources.  Every row appears once:
    when a source has no more blocks, the others go on in the same proportions.
    A source's documents are in random, repeatable order.  A document counts
    with its bytes plus one and belongs to the piece, half a block, in which it
    begins: ``mix_slot`` is that piece's place and ``mix_offset`` the place in it.  Null
    is a source like others; input columns with the new names are replaced.
    """
    return with_own_columns(documents, lambda rows, name: _mixed(rows, name(id), name(text), name(source), exponent, factors, block_bytes),
                            ["mix_lane", "mix_block", "mix_slot", "mix_offset"])


def _mixed(documents: DataFrame, id: str, text: str, source: str, exponent: float, factors: dict[str, float] | None, block_bytes: int) -> DataFrame:
    rows = documents.withColumn("_size", F.coalesce(F.octet_length(text), F.lit(0)) + 1)
    sizes = rows.groupBy(F.col(source).alias("source")).agg(F.sum("_size").alias("size"))
    schedule = source_schedule(sizes, exponent, factors).select(F.struct("source").alias("_source"), "splits")
    schedule = saved(running_total(schedule, [], F.lit(1), even_part(F.col("_source")), [shuffled(F.col("_source")), F.col("_source")], "mix_lane")
                     .withColumn("mix_lane", F.col("mix_lane").cast("int")), "schedule")
    placed = rows.withColumn("_source", F.struct(F.col(source).alias("source")))
    placed = running_total(placed, ["_source"], F.col("_size"), even_part(F.col(id)), [shuffled(F.col(id)), F.col("_size")], "_before")
    piece = max(block_bytes // 2, 1)
    # From the innermost split out, the side's k-th turn (from 0) is the turn of both sides in which it comes up.
    # That is ((k + 1) * whole - shift) div own, here without a product that could exceed a BIGINT.
    slot = F.expr("aggregate(splits, turn, (k, s) -> (k div s.own) * s.whole + ((k % s.own + 1) * s.whole - s.shift) div s.own)")
    return (placed.join(schedule, "_source").withColumn("mix_block", F.floor(F.col("_before") / block_bytes))
            .withColumn("turn", F.floor(F.col("_before") / piece)).withColumn("mix_offset", F.col("_before") % piece).withColumn("mix_slot", slot))
