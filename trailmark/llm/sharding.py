"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  They begin in random shards.  In each
round every linked document wants to go to the shard that holds most of its
group, and as many go as the shard has room for linked documents.  At last
every shard gives what it has over its quota, unlinked documents first, to
shards below theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.llm.columns import with_own_columns
from trailmark.llm.ranks import even_part, running_total, shuffled
from trailmark.runtime import saved


def _round(linked: DataFrame, number: int, capacity: float) -> DataFrame:
    """One round over the linked documents (group, row_key, shard)."""
    held = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
    # Among equally full shards each group prefers another one, so that no shard attracts all.
    wish = held.groupBy("group").agg(F.max(F.struct("n", F.xxhash64("group", "shard").alias("h"), "shard"))["shard"].alias("to"))
    movers = linked.join(saved(wish, "wishes"), "group")
    wanted = movers.groupBy("shard", "to").agg(F.count(F.lit(1)).alias("n"))
    room = (wanted.groupBy("shard").agg(F.greatest(capacity - F.sum("n"), F.lit(0.0)).alias("room"))
            .withColumnRenamed("shard", "to"))
    share = (wanted.filter("shard != to").groupBy("to").agg(F.sum("n").alias("n")).join(room, "to", "left")
             .select("to", (F.coalesce("room", F.lit(float(capacity))) / F.col("n")).alias("share")))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(number), "row_key"), 11) / float(1 << 53)
    return (movers.join(saved(share, "shares"), "to", "left")
            .withColumn("shard", F.when(chance < F.col("share"), F.col("to")).otherwise(F.col("shard")))
            .select(*linked.columns))


def shard_documents(documents: DataFrame, shards: int = 16, id: str = "doc_id", text: str = "text", rounds: int = 5,
                    keep: list[str] | None = None) -> DataFrame:
    """``documents``, or the columns ``keep`` of them, with (size, text_crc32, shard, slot).

    The shards' row counts differ by one at most.  ``slot`` numbers a shard's
    rows from 0 without gaps.  Null texts form a group as equal texts do; a
    group too large for one shard takes up several.  Repeated rows are kept.
    Input columns with the new names are replaced.
    """
    return with_own_columns(documents, lambda rows, name: _sharded(rows, shards, name(id), name(text), rounds, [name(c) for c in keep or documents.columns]),
                            ["size", "text_crc32", "shard", "slot"])


def _sharded(documents: DataFrame, shards: int, id: str, text: str, rounds: int, kept: list[str]) -> DataFrame:
    new = ["size", "text_crc32", "shard", "slot"]
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = documents.withColumns({
        "size": F.octet_length(content).cast("bigint") + 1, "text_crc32": F.crc32(content),
        "group": F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))})
    # Saved first, so that Spark knows its size and can split the join where one text has very many copies.
    repeated = saved(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("group", F.lit(True).alias("linked")), "repeated")
    key = F.xxhash64(id, "text_crc32")
    rows = (rows.withColumn("row_key", key).select(*kept, "size", "text_crc32", "group", "row_key").join(repeated, "group", "left")
            .withColumn("shard", F.pmod(F.xxhash64(F.lit("start"), "row_key"), F.lit(shards)).cast("int")))
    rows = saved(rows, "rows")
    linked = rows.filter("linked")
    capacity = rows.count() / shards
    for number in range(rounds):
        linked = saved(_round(linked, number, capacity), "linked")
    rows = rows.filter("linked is null").unionByName(linked)

    # Linked documents keep the first places, so that mostly unlinked ones go to other shards.
    first = F.when(F.col("linked"), F.lit(0)).otherwise(F.lit(1))
    order = [shuffled(F.col("row_key"))]
    ranked = saved(running_total(rows, ["shard"], F.lit(1), first * 1024 + even_part(F.col("row_key")), order, "slot"), "ranked")
    every = documents.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    whole, before = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (every.join(ranked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")), "shard", "left").fillna(0, ["n"])
              .withColumn("total", F.sum("n").over(whole))
              .withColumn("quota", F.floor(F.col("total") / shards) + (F.col("shard") < F.col("total") % shards).cast("int"))
              .withColumn("free", F.greatest(F.col("quota") - F.col("n"), F.lit(0)))
              .withColumn("from_free", F.coalesce(F.sum("free").over(before), F.lit(0))))
    over = ranked.join(F.broadcast(quotas.select("shard", "quota")), "shard")
    stay = over.filter("slot < quota").drop("quota")
    leave = running_total(over.filter("slot >= quota").drop("quota", "slot", "shard"), [], F.lit(1), even_part(F.col("row_key")), order, "_n")
    free = F.broadcast(quotas.filter("free > 0").select("shard", "free", "from_free", "n"))
    moved = (leave.join(free, (F.col("_n") >= F.col("from_free")) & (F.col("_n") < F.col("from_free") + F.col("free")))
             .withColumn("slot", F.col("n") + F.col("_n") - F.col("from_free")))
    columns = [*kept, *new]
    return stay.select(*columns).union(moved.select(*columns))
