"""Removing lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.columns import with_own_columns
from trailmark.llm.url_rules import ascii_lower
from trailmark.runtime import saved


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, ``A-Z`` as ``a-z``."""
    return ascii_lower(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def _pair(seed: str, value: Column) -> Column:
    # 128 bits: no two different lines or texts of a large corpus share them.
    return F.struct(F.xxhash64(F.lit(seed), value).alias("a"), F.xxhash64(F.lit(seed + "'"), value).alias("b"))


def drop_common_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", min_documents: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """``documents`` with common lines removed from ``text``, plus (n_lines, n_dropped).

    A line goes, everywhere, if its key has ``min_chars`` characters and is
    found in ``min_documents`` different documents.  Blank lines stay.  A null
    or empty text is one empty line.  Rows are told apart by ``id`` when
    documents are counted; rows without one are cleaned but not counted.
    Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    return with_own_columns(documents, lambda rows, name: _without_common_lines(rows, name(id), name(text), min_documents, min_chars),
                            ["n_lines", "n_dropped"])


def _without_common_lines(documents: DataFrame, id: str, text: str, min_documents: int, min_chars: int) -> DataFrame:
    rows = (documents.withColumn(text, F.coalesce(text, F.lit("")))
            .withColumn("_text", _pair("text", F.col(text))))
    lines = (rows.select(F.col(id).alias("id"), "_text", F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .withColumn("key", line_key(F.col("line"))).filter(F.char_length("key") >= max(min_chars, 1))
             .select("id", "_text", "at", _pair("line", F.col("key")).alias("line")))
    common = (lines.select("line", "id").distinct().groupBy("line").agg(F.count("id").alias("n"))
              .filter(F.col("n") >= min_documents).select("line"))
    # Both sides of later joins are saved first, so that Spark knows their sizes and can split
    # the joins where one line or one text is found very many times.
    common = saved(common, "common-lines")
    # Equal texts lose the same lines, so positions are gathered once for each different text.
    dropped = saved(lines.join(common, "line", "left_semi").groupBy("_text").agg(F.collect_set("at").alias("_dropped")), "dropped-lines")
    parts = F.split(text, "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_dropped"), lambda i: F.get(F.col("_lines"), i))
    return (rows.join(dropped, "_text", "left")
            .withColumn("n_lines", F.size(parts).cast("bigint"))
            .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"))
            .withColumn("_lines", F.when(F.col("n_dropped") > 0, parts))
            .withColumn(text, F.when(F.col("n_dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col(text))))
