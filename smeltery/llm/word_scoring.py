"""A corpus-wide unigram model with add-one smoothing, used as the baseline for a trained model's scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import byte_slices, row_sums
from smeltery.llm.corpus import KEY, KEY_SCHEMA, select_keyed_docs
from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.llm.tasks import Columns, map_partitions, map_slices
from smeltery.llm.words import split_lowercase_words

_MAX_COMMON_WORD_LENGTH = 32
_SLICE_BYTES = 2**23


def word_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = 2**18
) -> DataFrame:
    """Score all `docs` (doc_id, text) using token counts from the rows where `is_training` is true.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. Each output row has `KEY`, doc_id,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`, the sum over its tokens
    of log10((count + 1) / (train_tokens + distinct training tokens + 1)).

    Counts for the `max_common_words` most frequent short words are broadcast, and the rest are looked up
    with a join. This keeps hot keys out of the join without changing the result.

    A null or empty text has only the end-of-text token. IDs may be null or duplicated: every row is counted
    and scored. Empty input yields empty output, and extra columns are ignored.
    """
    train_df = select_keyed_docs(docs.filter(is_training)).select("text")
    counts = _word_counts(train_df)
    n_train_docs = train_df.count()
    train_tokens = (counts.measured["words"] or 0) + n_train_docs
    denominator = train_tokens + counts.count + (n_train_docs > 0) + 1

    short_words = counts.rows.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    common_scores = _with_common_words(
        select_keyed_docs(docs),
        short_words.orderBy(F.desc("count")).limit(max_common_words).toArrow(),
    )
    rare_scores = (
        common_scores.select("row", F.explode("rare_words").alias("word"))
        .join(counts.rows.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
    )
    log_count_sum = (
        F.col("common_sum")
        + F.coalesce("rare_sum", F.lit(0.0))
        + F.log10(F.lit(n_train_docs + 1))
    )
    return common_scores.join(rare_scores, "row", "left").select(
        *KEY,
        "doc_id",
        "n_tokens",
        (
            F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_train_docs > 0)
        ).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * F.log10(F.lit(denominator))).alias(
            "base_score"
        ),
    )


def _word_counts(texts: DataFrame) -> MaterializedTable:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"], 2 * _SLICE_BYTES):
                counts = pc.value_counts(
                    split_lowercase_words(batch["text"][row_slice])[0]
                )
                yield {"word": counts.field("values"), "count": counts.field("counts")}

    totals = (
        map_partitions(texts, count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return materialize_table(totals, "word-counts", words=F.sum("count"))


def _with_common_words(docs: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Sum the log counts of each document's common words, collect its `rare_words` and assign a unique `row` ID."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (
            common_counts["word"].combine_chunks(),
            np.append(np.log10(common_counts["count"].to_numpy() + 1), 0),
        )
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        vocab, log_counts = broadcast_vocab.value
        words, bounds = split_lowercase_words(batch["text"])
        vocab_indices = pc.index_in(words, value_set=vocab).fill_null(-1).to_numpy()
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_bounds = np.searchsorted(rare_indices, bounds)
        return {
            "n_tokens": np.diff(bounds) + 1,
            "n_common": np.diff(bounds - rare_bounds),
            "common_sum": row_sums(log_counts[vocab_indices], bounds),
            "rare_words": pa.LargeListArray.from_arrays(
                rare_bounds, words.take(rare_indices)
            ),
        }

    schema = f"{KEY_SCHEMA}, doc_id long, n_tokens long, n_common long, common_sum double, rare_words array<string>"
    scored = map_slices(docs, score_batch, schema, slice_bytes=_SLICE_BYTES)
    return materialize_table(
        scored.withColumn("row", F.monotonically_increasing_id()), "word-scores"
    ).rows
