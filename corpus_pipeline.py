"""A training corpus from raw documents: good texts, one of each group of copies, without personal data,
mixed to target weights and packed into windows.

Each stage takes all rows that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm import mixing, overlap, packing, privacy, quality
from llm.common import saved, table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by an overlap of 80 % of their five-word shingles, the one with the smallest doc_id."""
    return overlap.keep_one(docs, length=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    return privacy.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight takes it."""
    return mixing.mix(docs)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts in pieces, packed into windows. Workers also serve the other stages, so they keep few ids."""
    return packing.pack(docs, packing.default_tokenizer(), known=150_000)


STAGES = [
    ("quality_rules", good_texts),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
