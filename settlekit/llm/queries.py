"""Corpus jobs over a folder of tables, with the settings used in production.

Every job reads ``documents``, ``pages`` or ``embeddings`` from ``<folder>/<table>.parquet`` in full. Tokenizer files are taken
from the folder in the environment variable ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from settlekit.llm import (
    exact_copies,
    fill_in_middle,
    language,
    leakage,
    main_text,
    near_copies,
    packing,
    repeats,
    token_counts,
    token_files,
    url_filter,
    whitening,
)
from settlekit.session import work_dir
from settlekit.sources.tables import read_table

SHARDS = 24
SEQUENCE_TOKENS = 1024
#: Verdicts for hosts and paths; the longest that fits wins.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]
#: Sites of spam, gambling, advertising and adult pages, under each of the domains.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_DOMAINS = ("example.com", "example.net", "example.org")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"), words=3, similarity=0.85)


def token_files_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token files to the shared work folder and describe them as read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json", tokenizers), end_id=1)
    return token_files.describe_token_files(spark, path)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def url_verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    blocked = spark.createDataFrame([(f"{site}.{domain}",) for site in BLOCKED_SITES for domain in BLOCKED_DOMAINS], "host string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, blocked)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of at most 1024 tokens that hold all documents."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers), 2, SEQUENCE_TOKENS)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a third of all by a checksum of its id; never without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~is_held_out(F.col("doc_id"))), limits=False)
    return language.identify_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten words of a benchmark item, and which items."""
    found = leakage.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_copies.exact_copy_groups(read_table(spark, folder, "documents"))


def token_counts_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four leading whitened components of every embedding, fitted on each distinct vector once."""
    found = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat 50 words or more of an earlier one, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), length=50)
    n_removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents reordered for training on gaps, as digests of the new texts and of the originals rebuilt from them."""
    found = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"), seed=42, share=50, suffix_first=80)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
