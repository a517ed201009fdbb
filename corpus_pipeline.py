"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the stage before kept and is written before
the next one reads it, so a lost executor costs at most a stage's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.llm.packing import packed_texts
from rentalytics.llm.quality_model import keep_good
from rentalytics.llm.radix_dedup import drop_copies
from rentalytics.llm.simhash import keep_one_of_near
from rentalytics.llm.store import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_near(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of a fixed capacity."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
