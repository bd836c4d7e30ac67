"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL list for crawling holds millions of rules, too many to test one by one.
Each URL is therefore expanded into the expressions that could be listed (its
host and parent domains, each with the beginnings of its path). They are joined
to the rules on a short hash prefix, and the full digest confirms a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8


def url_host(url):
    """What stands between the first ``://`` and the path, query or fragment, lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url):
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` by the longest rule that fits its URL.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's. The longest
    rule (host and path together) wins; of equally long ones the one with the
    longer host, then ``block`` over ``allow``.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` and
    ``verdict`` in place of any columns so named. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and gets ``default``.
    Each row of ``pages``, repeated or not, gives one row. Rules with a null
    in any column are ignored.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rules = rules.select("verdict", F.translate("host", UPPER, LOWER).alias("host"), "path").dropna().distinct()
    rules = rules.withColumns({
        "labels": F.size(F.split("host", r"\.")), "letters": F.length("path"),
        "rule": F.concat("host", "path"), "digest": F.sha2(F.concat("host", F.lit("/"), "path"), 256)})
    # How many labels and path characters rules have: at most one entry per
    # pair of lengths, however many rules there are.
    shapes = rules.select("labels", "letters").distinct().orderBy("labels", "letters").collect()

    # Only distinct URLs are expanded, so a page listed many times costs one lookup.
    urls = pages.select(F.col(url).alias("url")).where(F.col("url").contains("://")).distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # A host holds no slash, so one between host and path keeps expressions apart.
    forms = F.lit(None).cast("array<string>")
    if shapes:
        forms = F.transform(
            F.filter(F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.letters).alias("letters"))
                               for s in shapes]),
                     lambda s: (F.size(F.split("host", r"\.")) >= s.labels) & (F.length("path") >= s.letters)),
            lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels),
                               F.lit("/"), F.substring(F.col("path"), F.lit(1), s.letters)))
    found = (urls.select("url", F.explode(F.array_distinct(forms)).alias("form"))
             .withColumn("digest", F.sha2("form", 256))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    listed = rules.select(F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"), F.col("digest").alias("full"),
                          "rule", "verdict", F.length("host").alias("host_length"))
    best = (found.join(listed, "prefix").where(F.col("digest") == F.col("full"))
            .groupBy("url").agg(F.max(F.struct(
                F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"),
                "rule", "verdict")).alias("best")))
    judged = pages.select(*own, F.col(url).alias("__url")).join(
        best.withColumnRenamed("url", "__key"), F.col("__url") == F.col("__key"), "left")
    return judged.select(
        *own, url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
