"""Licence texts and notices, recognised by the digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, spelling and the
names in their copyright lines. All that is normalised away, so that a plain hash
join tells which licence a text is. Only entire texts match: a licence with a
changed clause is another licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.license_texts import NAMES, whole_licenses

COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\r\n]*(copyright\s*(\(c\)|©|[\d\[{<])|©|\(c\)\s*\d).*$"
                  r"|^[^\p{L}\p{N}\r\n]*all rights reserved[^\p{L}\p{N}\r\n]*$")
#: Lines before a licence's body: its title, version and address, and copyright lines without a year.
#: A line with one of the words listed first is a sentence, which may add a condition.
HEADING = (r"(?i)\A([^\p{L}\p{N}]*+(?!.*\b(this|that|may|must|shall|can|cannot|not|no|is|are|you|your|under|only|without)\b)"
           r"(.{0,60}\blicen[cs]e\b([^\p{L}\p{N}\r\n]*\(.{1,40}\))?(,? *v(ersion|\.)? *\d.{0,30})?"
           r"|zero.clause bsd|version \d.{0,40}|https?://\S+|copyright .*|creative commons legal code|cc0 1\.0 universal"
           r"|(creative commons )?attribution.{0,40} 4\.0 international)[^\p{L}\p{N}\r\n]*\R){1,9}")

#: Words that mean the same, as they stand once punctuation is gone.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"), ("favour", "favor"), ("organisation", "organization"),
    ("copyright owner", "copyright holder"), ("v 2", "version 2"), ("v 3", "version 3"),
]
#: How notices begin; what remains is the licence's name.
NOTICE = (r"^(this \w+ is |it is )?(licensed|released|distributed|available|published|made available) "
          r"under (the terms of )?(the )?")


def canonical(text: Column) -> Column:
    """The text in lower case, with single spaces for all that is no letter or digit, and usual spellings."""
    # A pattern is only tried on texts that can match it, as most texts hold no licence.
    lower = F.lower(text)
    marked = F.contains(lower, F.lit("copyright")) | F.contains(lower, F.lit("(c)")) | F.contains(
        lower, F.lit("©")) | F.contains(lower, F.lit("rights reserved")) | lower.rlike("licen[cs]e|clause bsd")
    bare = F.when(marked, F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), HEADING, "")).otherwise(text)
    plain = F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(plain, NOTICE, "")


def known_licenses(spark) -> DataFrame:
    """(license, digest) of the known texts and notices."""
    rows = spark.createDataFrame(whole_licenses() + [(i, f"Licensed under the {name}") for i, name in NAMES],
                                 "license string, text string")
    return rows.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, notices) for every row.

    ``license`` is the licence that the whole text is, or null. ``notices`` are
    the licences that single lines name or are, sorted and without repeats.
    Null and empty texts have neither. Rows of one id and text give one row.
    ``known`` has ``license`` and ``digest``, as ``known_licenses`` gives.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Only the digests go on from here, the whole text's first and then each line's.
    lines = F.transform(F.split("text", r"\R"), lambda line: F.sha2(canonical(line), 256))
    texts = rows.select("id", F.xxhash64("text").alias("of"), F.posexplode_outer(
        F.concat(F.array(F.sha2(canonical(F.col("text")), 256)), lines)).alias("line", "digest"))
    found = texts.join(known, "digest", "left")
    return found.groupBy("id", "of").agg(
        F.min(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices")).select(
        F.col("id").alias(doc_id), "license", "notices")
