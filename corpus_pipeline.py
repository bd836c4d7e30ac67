"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before has kept, written as
Parquet, and returns those it keeps, with their columns as they were. Only the
last adds one. A lost executor repeats part of one stage at most.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import contamination, language, near_duplicates, tokens, toxicity
from shoplake.llm.storage import saved
from shoplake.sources.tables import read_table

#: From this probability on a document counts as toxic.
TOXIC_FROM = 0.5
#: Below this share no language fits a text.
LANGUAGE_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    classifier = toxicity.train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, classifier).where(
        F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has letters, unless no known language is at all likely.

    A text in a language that was not learned is taken for the most similar one and mostly stays.
    """
    found = language.identify(docs, language.train_identifier(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_FROM)).select(
        *docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, as little-endian unsigned 32-bit integers."""
    return tokens.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
