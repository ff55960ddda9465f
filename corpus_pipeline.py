"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents that the one before kept, and the
folder of tables.  All but the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm.conflict_packing import pack_documents
from autolot.llm.decontaminate import contamination
from autolot.llm.near_duplicates import near_duplicate_groups
from autolot.llm.quality_rules import judge_documents
from autolot.llm.storage import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``dropped``; null ids stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; empty ones fail."""
    return judge_documents(docs).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Documents are told apart by their id: of rows that repeat an id and its text, one stays.
    """
    others = near_duplicate_groups(docs).where("doc_id <> component_id")
    marked = _without(docs, others).withColumn("_text_hash", F.xxhash64("text"))
    return marked.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; see ``pack_documents``."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
