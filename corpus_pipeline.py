"""From raw documents to training shards: filter, remove copies and benchmark text, mix, shard.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before has kept and the folder of the other tables, and returns
documents with the columns they came with; the last adds shard and slot.
``run`` writes every step's result to the session's shared folder and reads it
back, so that a lost executor never repeats an earlier step.

All steps accept empty tables, null texts and further columns.  Rows that
repeat a ``doc_id`` stay or go together; rows without one are never removed as
copies or for benchmark text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import toxicity as classifier
from trailmark.llm.columns import with_own_columns
from trailmark.llm.contamination import contained_items
from trailmark.llm.mixing import mix_sources
from trailmark.llm.near_duplicates import near_duplicates
from trailmark.llm.ranks import running_total
from trailmark.llm.sharding import shard_documents
from trailmark.runtime import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~classifier.held_out(F.col("doc_id")))
    scored = classifier.score_documents(docs.select(F.struct("*").alias("row"), "text"), classifier.fit(docs, labels))
    return scored.filter(F.col("score") < classifier.CUT_OFF).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by 80 % shared word shingles."""
    copies = near_duplicates(docs, percent=80).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item of which they hold 80 % of the word shingles."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contained_items(docs, items, percent=80).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix, in which small sources have more than their share of the text."""
    return mix_sources(docs, exponent=0.7).orderBy("mix_slot", "mix_offset").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard, of 16 equal ones, and their slot in it.

    A shard's slots follow the order of the mix, which is the order of the rows
    in the Parquet files that ``docs`` are read from.
    """
    file_name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(file_name, pattern, 1).try_cast("bigint")
    # Spark numbers the files of a sorted table, and the pieces into which a long one is cut.
    file = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)").alias("piece"), F.xxhash64("_metadata.file_path").alias("path"))
    new = ["size", "text_crc32", "shard", "slot"]

    def placed(rows: DataFrame, name: Callable[[str], str]) -> DataFrame:
        rows = rows.withColumns({"file": file, "row": F.col("_metadata.row_index")})
        shards = shard_documents(rows.select(name("doc_id"), name("text"), "file", "row"), 16, name("doc_id"), name("text"), keep=["file", "row"])
        shards = running_total(shards.drop("slot"), ["shard"], F.lit(1), F.col("file"), [F.col("row")], "slot")
        return rows.join(shards.select("file", "row", *new), ["file", "row"])

    return with_own_columns(docs, placed, new)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
