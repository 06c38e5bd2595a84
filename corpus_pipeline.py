"""Documents to training sequences: quality rules, quality classifier, near-duplicates, packing.

Each stage takes (spark, documents, folder of the stored tables). Its result is stored and read by the next one. All but
the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.llm.packing import RANKS, pack_documents
from cratedig.llm.quality_model import keep_by_score
from cratedig.llm.quality_rules import keep_by_rules
from cratedig.llm.simhash import without_near_duplicates
from cratedig.llm.workers import table, tokenizer_file
from cratedig.session import Materializer


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier scores low."""
    return keep_by_score(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(RANKS))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    store = Materializer(spark, "corpus")
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
