"""Queries that run the operators with production settings, each as a function of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `pages` (page_id, url). The TOKENIZER_DIR environment variable points to the directory of vocabulary files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.corpus import KEY, in_fold
from smeltery.llm.languages import LanguageModel, identify_languages
from smeltery.llm.lm_scoring import attention_scores
from smeltery.llm.minhash import MinHashSettings
from smeltery.llm.near_duplicates import near_duplicate_groups
from smeltery.llm.packing import pack_documents
from smeltery.llm.pieces import encode_n_best
from smeltery.llm.quality import NgramRatios, evaluate_quality
from smeltery.llm.repeats import remove_duplicate_spans
from smeltery.llm.sharding import build_shard_manifest
from smeltery.llm.url_rules import ALLOW, BLOCK
from smeltery.llm.urls import classify_urls
from smeltery.llm.word_scoring import word_scores
from smeltery.validation import require_settings

PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labelled as high quality."""
    return table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file. A folder without a scheme is local to the machine that submits the job."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=folder)
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention model and a word-count baseline.

    One seventh of the documents is held out from both models to measure how well each generalises.
    """
    docs = table(spark, data_dir)
    held_out = in_fold(7, 2)
    baseline_scores = word_scores(docs, ~held_out)
    model_scores = (
        attention_scores(docs, ~held_out, tokenizer_path(SCORING_TOKENIZER))
        .drop("doc_id")
        .dropDuplicates(KEY)
    )
    return baseline_scores.join(model_scores, KEY).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences that all match the corpus source mix."""
    return with_checksum(
        pack_documents(table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER))
    ).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def url_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to decision trees trained on the rule-labelled URLs."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def quality_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the base rules and resemble the trusted set."""
    docs = table(spark, data_dir)
    return evaluate_quality(
        docs, NgramRatios.fit(docs, load_trusted_ids(spark, data_dir))
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three SentencePiece segmentations per document, each verified by round-trip decoding."""
    return encode_n_best(table(spark, data_dir), tokenizer_path(PIECE_MODEL))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        table(spark, data_dir), MinHashSettings(shingle_words=3, min_percent=85)
    ).drop(*KEY)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because changing the shard count requires a full reshard.
    """
    return build_shard_manifest(table(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def substring_dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate spans of 100+ bytes removed from each document, with a digest of the remaining bytes."""
    return remove_duplicate_spans(table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
