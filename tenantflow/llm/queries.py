"""The operators applied to whole tables; each takes ``(spark, root)``.

``root`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm import language, near_duplicates, quality, secret_scan, token_alignment, toxicity, warc
from tenantflow.llm.decontamination import find_benchmark_words
from tenantflow.llm.mixing import mix
from tenantflow.llm.ranked_search import build_index, search
from tenantflow.llm.repeated_spans import without_repeats
from tenantflow.llm.storage import stored
from tenantflow.llm.suffix_ranks import without_repeated_strings
from tenantflow.llm.token_files import read_tokens, write_tokens
from tenantflow.session import work_dir
from tenantflow.sources.tables import read_table

#: The tokenizer's file within the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

#: The tokenizers whose tokens are aligned, in the same folder.
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def bucket_of(column: str, buckets: int) -> Column:
    """A fixed split of rows: the crc32 of the value as text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs``, read back: each document's place, length and checksum."""
    path = f"{work_dir(spark, 'tokens')}/data"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), end_id=END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise every document into binary files and report what they hold."""
    return encode_documents(spark, read_table(spark, root, "documents"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document and the number of links its text has."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", "group_id", "n_links", F.col("first").alias("kept"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(read_table(spark, root, "documents"), keep=["doc_id"])


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from fitting."""
    docs = read_table(spark, root, "documents").withColumn("held_out", bucket_of("doc_id", 4) == 2)
    model = language.fit(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = language.identify(docs, model, keep=["doc_id", "held_out"])
    return found.withColumnRenamed("lang_score", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document occur in benchmark passages, and of which items."""
    found = find_benchmark_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by quality rules and by how its host's documents fare."""
    judged = quality.judge(read_table(spark, root, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "host_rate")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    left = without_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones as revisits, and report what the archives hold."""
    warc.register(spark)
    path = f"{work_dir(spark, 'warc')}/data"
    pages = read_table(spark, root, "pages")
    warc.with_revisits(pages).write.format("warc").mode("append").save(path)
    page_of = lambda column: F.regexp_extract(column, r"urn:page:(-?\d+)", 1).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page_of("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
        .otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page_of("refers_to").alias("refers_to"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents is held out from fitting."""
    docs = read_table(spark, root, "documents").withColumn("held_out", bucket_of("doc_id", 3) == 1)
    hashed = docs.where(~F.coalesce("held_out", F.lit(False))).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    labels = read_table(spark, root, "labels").where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.fit(hashed.join(labels, "doc_id"), hash_col="hash")
    scored = toxicity.score(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, in known forms and by their randomness."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document and report how common the links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    aligned = stored(token_alignment.align(read_table(spark, root, "documents"), *files), "aligned")
    return token_alignment.summarise(aligned, token_alignment.link_counts(aligned, *files), *files)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long byte strings that stand in the corpus more than once."""
    left = without_repeated_strings(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    index = stored(build_index(read_table(spark, root, "documents")), "index")
    return search(index, read_table(spark, root, "benchmark"))
