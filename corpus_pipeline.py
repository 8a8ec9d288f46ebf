"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All but the last return the columns of `docs`. See the underlying operators for
how each stage handles nulls, duplicate rows and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.languages import LanguageModel, filter_by_language_confidence
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.packing import pack_documents
from smeltery.llm.quality import NgramRatios, filter_by_quality
from smeltery.llm.queries import (
    PACKING_TOKENIZER,
    table,
    tokenizer_path,
    load_trusted_ids,
    with_checksum,
)
from smeltery.llm.repeats import deduplicate_substrings
from smeltery.llm.steps import materialize_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' own labels and drop low-confidence documents."""
    return filter_by_language_confidence(docs, LanguageModel.fit(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted set in `labels`."""
    return filter_by_quality(
        docs, NgramRatios.fit(docs, load_trusted_ids(spark, sf_dir))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 or more bytes, keeping the first occurrence."""
    return deduplicate_substrings(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 1,024-token windows that preserve the source mixture."""
    return with_checksum(pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet on shared storage for the next stage."""
    docs, previous = table(spark, sf_dir), None
    for name, stage in STAGES:
        result = materialize_table(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs
