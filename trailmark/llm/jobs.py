"""Corpus jobs ``job(spark, tables_dir) -> DataFrame``, one per operator, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import private_data, toxicity
from trailmark.llm.contamination import contained_items
from trailmark.llm.line_dedup import drop_common_lines
from trailmark.llm.mixing import mix_sources
from trailmark.llm.near_duplicates import near_duplicates
from trailmark.llm.nearest_vectors import nearest_vectors
from trailmark.llm.ngram_scores import score_by_ngrams
from trailmark.llm.sharding import shard_documents
from trailmark.llm.similar_vectors import similar_vectors
from trailmark.llm.url_rules import ALLOW, BLOCK, ListedRule, judge_urls
from trailmark.llm.whitening import finite, fit_whitening, whiten
from trailmark.runtime import saved

URL_RULES = [
    ListedRule("org", "/", ALLOW),
    ListedRule("example.org", "/es/", BLOCK),
    ListedRule("example.org", "/en/1", BLOCK),
    ListedRule("com", "/fr/", ALLOW),
    ListedRule("com", "/de/", BLOCK),
]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL: (page_id, host, path, rule, verdict, matched)."""
    pages = _table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "matched")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Component and kept mark of every document; linked from 85 % shared word shingles on."""
    return near_duplicates(_table(spark, base, "documents"), percent=85)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in a mix that gives small sources more than their share of the text."""
    mixed = mix_sources(_table(spark, base, "documents"), exponent=0.7)
    return mixed.select("doc_id", "source", "mix_lane", "mix_block", "mix_slot", "mix_offset")


def documents_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and the SHA-256 of every text without the lines found in ten or more documents."""
    cleaned = drop_common_lines(_table(spark, base, "documents").select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of equal row counts."""
    placed = shard_documents(_table(spark, base, "documents").select("doc_id", "text"), 16, keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.98 or more within a label."""
    return similar_vectors(_table(spark, base, "embeddings"), threshold=0.98)


def benchmark_items_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with each benchmark item of which it holds 80 % of the word shingles."""
    return contained_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"), percent=80)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for testing."""
    documents, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    model = toxicity.fit(documents, labels.filter(~toxicity.held_out(F.col("doc_id"))))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.CUT_OFF).cast("int").alias("predicted"))


def private_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and digest of the certain spans of every document, and all spans, as kind:start:end."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    found = private_data.find_private_data(documents, private_data.fit(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in private_data.KINDS], F.sha2(listed("certain"), 256).alias("base_sha256"),
                        listed("found").alias("spans"))


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stupid-backoff score of every document under a trigram model of all documents."""
    return score_by_ngrams(_table(spark, base, "documents"), order=3)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest of all embeddings, by inner product, for every twentieth one: (query_id, rank, vec_id, score)."""
    vectors = _table(spark, base, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors, k=20).withColumnRenamed("id", "vec_id")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every finite embedding along the first four principal components, one row for each: see ``fit_whitening``.

    Entries are first rounded down to 256ths.  The fit takes each distinct
    vector once.  ``deviation`` is the squared distance from the mean, times
    the squared number of fitted vectors, exact; null beyond a BIGINT.
    """
    rows = (_table(spark, base, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter(finite(F.col("vector"))).withColumn("vector", F.transform("vector", lambda c: F.floor(c * 256))))
    model = fit_whitening(saved(rows.select("vector").distinct(), "whitening-fit"))
    if model is None:
        return rows.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    offset = F.zip_with("vector", F.array(*[F.lit(s).cast("bigint") for s in model.sums]), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("bigint")), s))
    deviation = F.aggregate(offset, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:4]]).cast("array<double>")
    return (whiten(rows, model).select("vec_id", deviation.alias("deviation"), F.posexplode(F.slice("whitened", 1, 4)).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
