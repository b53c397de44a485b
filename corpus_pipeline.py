"""Prepares a table of documents for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
one before it kept. ``run`` writes what a stage returns to the shared
checkpoint folder and reads it back for the next. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm import language
from tenantflow.llm.decontamination import find_benchmark_words
from tenantflow.llm.mixing import mixed_documents
from tenantflow.llm.near_duplicates import without_near_duplicates
from tenantflow.llm.queries import encode_documents
from tenantflow.llm.storage import stored
from tenantflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents in none go."""
    judged = language.identify(docs, language.fit(docs))
    kept = judged.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    found = find_benchmark_words(docs, read_table(spark, root, "benchmark"), keep=docs.columns, short_items=False)
    return found.where("n_hit = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of words, repeating small sources."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and report each document's place, length and checksum in them."""
    return encode_documents(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take ``documents`` through all stages; the result is the last one's."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
