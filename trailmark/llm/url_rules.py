"""URL filtering by listed rules and by rules mined from labelled URLs.

Listed host/path rules decide first.  For every other URL the verdict comes
from association rules: FP-growth finds combinations of URL tokens that are
frequent among labelled URLs, and combinations that point to one label with
enough confidence become rules.  A rule is filed under its rarest token, so a
URL is compared only with rules that share that token.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.llm.columns import with_own_columns
from trailmark.runtime import saved

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class ListedRule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def ascii_lower(text: Column) -> Column:
    """``A-Z`` as ``a-z``; other letters stay as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _listed(rules: list[ListedRule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct (rule, verdict), else null; of two equally long ones, the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.host)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked ``h:`` and ``p:``, sorted."""
    words = lambda part, text: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}-]+"), lambda w: w != ""), lambda w: F.concat(F.lit(part), w))
    return F.array_sort(F.array_distinct(F.concat(words("h:", host), words("p:", ascii_lower(path)))))


def equal_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """(token, item, token_freq) for tokens in ``min_support`` of the rows; tokens of exactly the same rows share one item.

    A long URL that is repeated often would otherwise give a rule for every
    combination of its words.
    """
    total = labelled.count()
    of_rows = lambda seed: F.sum(F.xxhash64(F.lit(seed), "tokens").cast("decimal(20,0)"))
    tokens = (labelled.select("tokens", F.explode("tokens").alias("token")).groupBy("token")
              .agg(F.count(F.lit(1)).alias("token_freq"), F.struct(F.count(F.lit(1)), of_rows(1), of_rows(2)).alias("rows"))
              .filter(F.col("token_freq") >= min_support * total))
    return saved(tokens.select("token", F.min("token").over(Window.partitionBy("rows")).alias("item"), "token_freq"), "tokens")


def mine_rules(labelled: DataFrame, tokens: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Rules (items, label, confidence, support, filed_under) from rows (tokens, label) and their ``equal_tokens``.

    A combination must occur, with its label, in ``min_support`` of the
    labelled rows, and carry that label in ``min_confidence`` of the rows that
    hold it.  A rule that has a shorter one of the same label and at least its
    confidence inside it adds nothing, but does no harm, and stays.
    """
    # Few tokens can be in a hundredth of all URLs, so that their list is short.
    items = [r["item"] for r in tokens.select("item").distinct().collect()]
    known = F.array(*map(F.lit, items)).cast("array<string>")
    baskets = labelled.select(F.concat(F.array_intersect("tokens", known), F.array(F.concat(F.lit("label="), "label"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules
             .filter(F.col("consequent")[0].startswith("label=")).filter(~F.exists("antecedent", lambda t: t.startswith("label=")))
             .select(F.array_sort("antecedent").alias("items"), F.substring(F.col("consequent")[0], 7, 1 << 20).alias("label"),
                     "confidence", "support"))
    # Within one rule the rarest item has the fewest URLs to be compared with.
    counts = tokens.filter("token = item").select("item", "token_freq")
    rarest = (rules.select("items", F.explode("items").alias("item")).distinct().join(counts, "item")
              .groupBy("items").agg(F.min(F.struct("token_freq", "item"))["item"].alias("filed_under")))
    return rules.join(rarest, "items")


def match_rules(urls: DataFrame, rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` of ``urls`` that some rule fits: the label of the most confident one.

    Of equal tokens any one will do.  Ties go to the rule with more support,
    then more of the URL's tokens, then the last label and tokens in
    alphabetical order.  Returns (tokens, label, matched).
    """
    own = (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(tokens.select("token", "item"), "token")
           .groupBy("tokens").agg(F.collect_list(F.struct("token", "item")).alias("own")))
    matched = F.array_sort(F.transform(F.filter("own", lambda t: F.array_contains("items", t["item"])), lambda t: t["token"]))
    strength = F.struct("confidence", "support", F.size("matched").alias("n"), "label", "matched")
    return (own.withColumn("filed_under", F.explode(F.array_distinct(F.col("own.item")))).join(rules, "filed_under")
            .filter(F.size(F.array_except("items", F.col("own.item"))) == 0).withColumn("matched", matched)
            .groupBy("tokens").agg(F.max(strength).alias("best"))
            .select("tokens", F.col("best.label").alias("label"), F.col("best.matched").alias("matched")))


def judge_urls(pages: DataFrame, rules: list[ListedRule], url: str = "url", labelled: DataFrame | None = None,
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Add ``host, path, rule, verdict, matched`` to ``pages``.

    ``labelled`` holds (url, label) rows with labels ``allow`` and ``block``;
    without it, the URLs that listed rules decide are the labelled ones, and
    what the list says of them is carried over to similar URLs.  A URL that
    neither kind of rule fits is allowed.  Null URLs and URLs without ``://``
    have an empty host and path.  Every row comes back once; columns of the
    input that clash with the new ones are replaced.
    """
    return with_own_columns(pages, lambda rows, name: _judged(rows, rules, name(url), labelled, min_support, min_confidence),
                            ["host", "path", "rule", "verdict", "matched"])


def _judged(pages: DataFrame, rules: list[ListedRule], url: str, labelled: DataFrame | None, min_support: float, min_confidence: float) -> DataFrame:
    rows = (pages.select("*", url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
            .withColumn("_listed", _listed(rules, F.col("host"), F.col("path")))
            .withColumn("_tokens", url_tokens(F.col("host"), F.col("path"))))
    if labelled is None:
        known = rows.filter("_listed is not null").select(F.col("_tokens").alias("tokens"), F.col("_listed.verdict").alias("label"))
    else:
        known = (labelled.filter(F.col("label").isin(ALLOW, BLOCK))
                 .select(url_tokens(url_host(F.col("url")), url_path(F.col("url"))).alias("tokens"), "label"))
    open_urls = rows.filter("_listed is null").select(F.col("_tokens").alias("tokens"))
    tokens = equal_tokens(known, min_support)
    mined = match_rules(open_urls, mine_rules(known, tokens, min_support, min_confidence), tokens).select(
        F.col("tokens").alias("_tokens"), F.col("label").alias("_label"), "matched")
    return (rows.join(mined, "_tokens", "left")
            .withColumn("rule", F.col("_listed.rule"))
            .withColumn("verdict", F.coalesce("_listed.verdict", "_label", F.lit(ALLOW)))
            .withColumn("matched", F.when(F.col("_listed").isNull(), F.array_join("matched", " ")))
            .drop("_listed", "_tokens", "_label"))
