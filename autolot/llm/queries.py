"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm.conflict_packing import pack_documents
from autolot.llm.decontaminate import contamination
from autolot.llm.html_text import extract_text
from autolot.llm.near_duplicates import near_duplicate_groups
from autolot.llm.quality_rules import judge_documents
from autolot.llm.repeated_text import remove_repeated_text
from autolot.llm.token_counts import count_tokens
from autolot.llm.token_matrices import pack_token_matrices
from autolot.llm.url_templates import UrlRule, judge_urls
from autolot.llm.warc import read_archives, write_archives
from autolot.workspace import new_run_dir

#: Which sites to crawl: the longest place that fits a url decides.
CRAWL_RULES = [
    UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"), UrlRule("block", "com/de/"),
]
#: Tokens that a document may have to be used without being cut.
MAX_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences that mix sources and repeat no text."""
    return pack_documents(_table(spark, folder, "documents"))


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return pack_token_matrices(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    archives = new_run_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    page = F.regexp_extract(F.col("record_id"), "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    referred = F.regexp_extract(F.col("refers_to"), "^<urn:page:(-?[0-9]+)>$", 1)
    return read_archives(spark, archives).where("kind <> 'gap'").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), referred).cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words and lines, and whether it passes the rules."""
    return judge_documents(_table(spark, folder, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl the url of each page, by rules and by what they imply."""
    return judge_urls(_table(spark, folder, "pages"), CRAWL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has to be cut."""
    counted = count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand anywhere else too."""
    return remove_repeated_text(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
