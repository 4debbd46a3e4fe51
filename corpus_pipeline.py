"""From raw documents to packed training sequences, one stage after the other.

Documents of poor quality go, one of each group of near copies stays, passages that repeat across the
corpus are cut, sources are mixed to their target weights, and the rest is tokenised and packed.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the raw tables, and returns its
documents in the columns of ``docs``; the last returns packed pieces. Between stages the documents
are written to the cluster's shared folder, so each stage reads its input once, from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import mixing, packing, quality, simhash, substring
from shopfloor.llm.common import limit_batches, read_table, store

#: Encoded words that a worker keeps while packing: the workers have served all earlier stages by
#: then and hold memory from those.
REMEMBERED_WORDS = 150_000


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the voting rules find good."""
    limit_batches(spark)
    return quality.keep_good(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    limit_batches(spark)
    return simhash.drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    limit_batches(spark)
    return substring.drop_repeated_passages(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_sources(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    limit_batches(spark)
    return packing.pack_documents(docs, remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("substring dedup", substring_dedup),
    ("mixing sources to target weights", source_mixing),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
