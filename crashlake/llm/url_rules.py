"""Filter URLs by written rules and by association rules mined from them.

The written rules judge part of the URLs. FP-growth then finds which
combinations of URL tokens go with a verdict, and the rules that have enough
support and confidence judge the rest.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path from the host's end up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """The distinct host labels, path parts and query keys of a URL, with numbers as ``0``."""
    labels = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(url_path(url), "[/.]"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0")))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts, keys), lambda x: ~F.endswith(x, F.lit(":")))))


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, as a struct; else null.

    A rule fits its host and all subdomains where the path starts with its own.
    The list is short and written by hand.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from token combinations to verdicts.

    ``judged``: columns ``tokens`` and ``verdict``. Returns ``items``,
    ``verdict``, ``confidence``, ``support`` and ``rarest``, the item of the rule
    that the fewest URLs have. At least ``min_support`` of the URLs have all
    items of a rule, which bounds the number of rules whatever the input.
    """
    baskets = judged.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT))).where("lift > 1")
    rules = rules.select(
        F.array_sort("antecedent").alias("items"), F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 99).alias("verdict"), "confidence", "support"
    )
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("item"), "freq")
    return (
        rules.withColumn("item", F.explode("items"))
        .join(single, "item")
        .groupBy("items", "verdict", "confidence", "support")
        .agg(F.min_by("item", F.struct("freq", "item")).alias("rarest"))
    )


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each token set that a rule fits, the verdict of the most confident one.

    Rules are looked up by their rarest item, so that a set only meets rules
    that it may satisfy. Between equal rules, those with more support and then
    the first by items win.
    """
    meets = sets.select("tokens", F.explode("tokens").alias("rarest")).join(rules, "rarest")
    fits = meets.where(F.size(F.array_except("items", "tokens")) == 0)
    best = F.struct(-F.col("confidence"), -F.col("support"), "items", "verdict")
    return fits.groupBy("tokens").agg(F.min_by(F.struct("items", "verdict", "confidence"), best).alias("mined"))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], min_support: float = 0.01, min_confidence: float = 0.8, default: str = "allow"
) -> DataFrame:
    """Give each page a verdict: the written rule's, else the mined rule's, else ``default``.

    ``pages``: columns ``page_id`` and ``url``; others are ignored. Returns one row
    for each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the written
    rule or null), ``verdict``, ``mined_items`` and ``mined_confidence`` (null
    where no mined rule decided). A null URL, or one without ``://``, has an
    empty host and path and gets ``default``.
    """
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), url_tokens(F.col("url")).alias("tokens"))
    read = read.withColumn("written", written_rule(F.col("host"), F.col("path"), rules))
    judged = read.where("written is not null").select("tokens", F.col("written.verdict").alias("verdict"))
    mined = match_rules(read.where("written is null").select("tokens").distinct(), mine_rules(judged, min_support, min_confidence))
    joined = read.join(mined, "tokens", "left").withColumn("mined", F.when(F.col("written").isNull(), F.col("mined")))
    return joined.select(
        "page_id", "host", "path", F.col("written.rule").alias("rule"),
        F.coalesce("written.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.col("mined.items").alias("mined_items"), F.col("mined.confidence").alias("mined_confidence"),
    )
