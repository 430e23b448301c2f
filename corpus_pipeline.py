"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and ``folder``
holds the raw tables. Null texts count as empty, and repeated rows as copies, of which one stays. ``run`` writes every stage's result to the shared folder and reads it again, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketvault.llm import bpe, exact_dedup, mixing, quality, simhash
from basketvault.llm.common import read_table
from basketvault.llm.queries import THRESHOLD, vocabulary_path
from basketvault.plans.store import workspace_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if there are no labels to learn from."""
    judge = quality.classifier(docs, read_table(spark, folder, "labels"), 4, 2)
    if judge is None:
        return docs
    return docs.where(quality.probability(judge)("text") >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of their sources' weights; some are left out, some repeated."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the token ids of their texts in ``ids``."""
    return bpe.encode(docs, bpe.read_vocabulary(vocabulary_path()))


STAGES = [
    ("quality filter", keep_good),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    results = f"{workspace_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{step}")
        docs = spark.read.parquet(f"{results}/{step}")
    return docs
