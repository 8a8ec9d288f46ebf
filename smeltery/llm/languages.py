"""Language identification based on Joulin et al., "Bag of tricks for efficient text classification", 2016.

A text is represented as the mean embedding of its words' hashed byte n-grams, and a linear softmax classifier
predicts its language. The model is trained on a bounded sample of labelled spans. Spans from held-out
documents are then used to calibrate its confidence, which must increase with text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    lengths_to_bounds,
    byte_slices,
    ragged_indices,
    row_sums,
    sum_by_key,
    unpack,
)
from smeltery.llm.corpus import WORD_PATTERN, matches, text_or_empty
from smeltery.llm.tasks import prepare_workers
from smeltery.llm.words import split_lowercase_words
from smeltery.validation import require_columns

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_NGRAM_BYTES = (2, 3, 4)
# Span lengths in words. Each sampled document yields one span per length, so training also covers short texts.
_SPAN_WORDS = (1, 2, 3, 5, 8, 16, 32, 64)
_SPAN_CHARACTERS = 1024
_CALIBRATION_FOLDS = 8
_BATCH_SPANS = 32
_EMBEDDING_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. `max_documents` caps the sample, split evenly across at most `max_languages` languages."""

    max_documents: int = 4000
    max_languages: int = 1000
    bucket_bits: int = 17
    width: int = 16
    updates: int = 2500
    learning_rate: float = 0.5
    seed: int = 0


class LanguageModel:
    """A language classifier: embeddings, softmax weights and calibration for the confidence and coverage checks.

    The last embedding dimension is not learned. It flags n-grams seen in training, so its mean over a text is
    the text's n-gram coverage. This detects unseen scripts that the softmax would confidently misclassify.
    """

    def __init__(self, languages: list[str], settings: LanguageSettings) -> None:
        self.languages = languages
        self._settings = settings
        self._embeddings = np.zeros(
            (2**settings.bucket_bits, settings.width + 1), np.float32
        )
        rng = np.random.default_rng(settings.seed)
        self._output = rng.normal(0, 0.5, (settings.width, len(languages))).astype(
            np.float32
        )
        self._sharpness = 1.0
        self._length_power = 0.0
        self._least_familiarity = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Train on the `docs` with a non-null `lang` and at least one letter in `text`. No other column is read."""
        sample = _sample_spans(docs, settings)
        languages, labels = np.unique(
            np.array([row.lang for row in sample], object), return_inverse=True
        )
        model = cls(languages.tolist(), settings)
        if sample:
            spans = pa.array([row.span for row in sample])
            # If a language has only one document, use it for training rather than calibration.
            is_holdout = np.array([row.lot % _CALIBRATION_FOLDS == 0 for row in sample])
            is_holdout &= np.isin(labels, labels[~is_holdout])
            model._learn(spans.filter(~is_holdout), labels[~is_holdout])
            if is_holdout.any():
                model._calibrate(spans.filter(is_holdout), labels[is_holdout])
        return model

    def predict(self, texts: pa.Array, min_confidence: float) -> pa.StructArray:
        """Return each text's `lang_pred`, calibrated probability `score` and `accepted` flag."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lang_preds = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        accepted = has_letter
        if self.languages:
            means, ngram_counts = self._mean_embeddings(texts)
            logits = means[:, :-1] @ self._output
            probabilities = _softmax(
                logits * (self._sharpness * ngram_counts**self._length_power)[:, None]
            )
            lang_preds[has_letter] = np.array(self.languages, object)[
                logits.argmax(axis=1)[has_letter]
            ]
            scores = probabilities.max(axis=1) * has_letter
            accepted = (
                has_letter
                & (scores >= min_confidence)
                & (means[:, -1] >= self._least_familiarity)
            )
        columns = [pa.array(lang_preds, pa.string()), scores, accepted]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])

    def prediction(
        self, spark: SparkSession, text: Column, min_confidence: float
    ) -> Column:
        """Broadcast the model and apply `predict` as an Arrow UDF, returning a struct column."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, accepted boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in byte_slices(texts, 2**22):
                    yield broadcast_model.value.predict(texts[chunk], min_confidence)

        return predict(text)

    def _ngrams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each word's n-grams and their bounds. Words are space-padded on both sides."""
        data, bounds = unpack(words)
        padded = np.pad(
            np.insert(data, bounds, ord(" ")), (0, max(_NGRAM_BYTES))
        ).astype(np.uint32)
        num_starts = len(data) + len(words)
        ngram, in_word = padded[:num_starts], True
        buckets = np.empty((num_starts, len(_NGRAM_BYTES)), np.int32)
        for length in range(2, max(_NGRAM_BYTES) + 1):
            last_byte = padded[length - 1 :][:num_starts]
            ngram = ngram << 8 | last_byte * in_word
            in_word = in_word & (last_byte != ord(" "))
            if length in _NGRAM_BYTES:
                # Fibonacci hashing: multiply by 2^32 divided by the golden ratio.
                hashed = ngram * np.uint32(0x9E3779B1)
                buckets[:, _NGRAM_BYTES.index(length)] = hashed >> (
                    32 - self._settings.bucket_bits
                )
        return buckets.ravel(), (bounds + np.arange(len(bounds))) * len(_NGRAM_BYTES)

    def _mean_embeddings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean embedding and n-gram count. Each distinct word's n-grams are summed only once."""
        words, bounds = split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        buckets, word_bounds = self._ngrams(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        sums = _embedding_bag_sums(
            _embedding_bag_sums(self._embeddings, buckets, word_bounds),
            word_ids,
            bounds,
        )
        ngram_counts = np.maximum(row_sums(np.diff(word_bounds)[word_ids], bounds), 1)
        return sums / ngram_counts[:, None], ngram_counts

    def _learn(self, spans: pa.Array, labels: np.ndarray) -> None:
        """Minimize cross-entropy with stochastic gradient descent, decaying the learning rate linearly to zero."""
        words, word_bounds = split_lowercase_words(spans)
        buckets, bounds = self._ngrams(words)
        bounds = bounds[word_bounds]
        self._embeddings[buckets, -1] = 1
        rng = np.random.default_rng(self._settings.seed)
        num_steps = self._settings.updates
        for step in range(num_steps):
            learning_rate = self._settings.learning_rate * (1 - step / num_steps)
            batch = rng.integers(len(spans), size=_BATCH_SPANS)
            lengths = bounds[batch + 1] - bounds[batch]
            span_idx, pos = ragged_indices(lengths)
            batch_buckets = buckets[bounds[batch][span_idx] + pos]
            weights = (1 / lengths[:, None]).astype(np.float32)
            hidden = (
                _embedding_bag_sums(
                    self._embeddings, batch_buckets, lengths_to_bounds(lengths)
                )[:, :-1]
                * weights
            )
            errors = _softmax(hidden @ self._output)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            unique_buckets, gradients = sum_by_key(
                batch_buckets, (errors @ self._output.T * weights)[span_idx]
            )
            self._embeddings[unique_buckets, :-1] -= learning_rate * gradients
            self._output -= learning_rate / len(batch) * hidden.T @ errors

    def _calibrate(self, spans: pa.Array, labels: np.ndarray) -> None:
        """Grid-search a length-dependent temperature to maximize held-out likelihood, and set the minimum coverage."""
        means, ngram_counts = self._mean_embeddings(spans)
        logits = means[:, :-1] @ self._output

        def log_loss(params: tuple[float, float]) -> float:
            probabilities = _softmax(
                logits * (params[0] * ngram_counts ** params[1])[:, None]
            )
            return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-9).mean()

        self._sharpness, self._length_power = min(
            product(2.0 ** np.arange(-8, 2, 0.5), np.arange(5) / 4), key=log_loss
        )
        self._least_familiarity = np.median(means[:, -1]) / 2


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return `lang_pred`, its probability `score` and an `accepted` flag for each row of `docs` (doc_id, text).

    A prediction is rejected if it scores below `min_confidence` or its n-gram coverage is under half the held-out
    median. Null texts and texts without letters are labelled "und" with score 0 and rejected. A model with no training
    data labels every text "und" but rejects only those. Ties go to the language whose name sorts first.

    Long texts are not truncated. Each row is classified by its text alone, regardless of its id or any
    duplicates. Empty input gives empty output, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    prediction = model.prediction(docs.sparkSession, text_or_empty(), min_confidence)
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, preserving all columns."""
    return docs.filter(
        model.prediction(docs.sparkSession, text_or_empty(), min_confidence)["accepted"]
    )


def _sample_spans(docs: DataFrame, settings: LanguageSettings) -> list:
    """Sample distinct documents by text hash (`lot`) and collect spans at pseudorandom offsets as (lot, lang, span)."""
    require_columns(docs, ["text", "lang"], "the documents")
    labelled = (
        docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )
    hashed = labelled.withColumn("lot", F.xxhash64("text"))
    doc_counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(settings.max_languages + 1)
    )
    if len(doc_counts) > settings.max_languages:
        raise ValueError(
            f"the documents have more than {settings.max_languages} languages"
        )
    if not doc_counts:
        return []

    # `rank` estimates how many documents in the same language have a smaller hash.
    doc_count = F.create_map(
        *[F.lit(value) for entry in doc_counts.items() for value in entry]
    )[F.col("lang")]
    ranked = hashed.withColumn("rank", (F.col("lot") / 2.0**64 + 0.5) * doc_count)
    sampled = ranked.filter(F.col("rank") <= settings.max_documents / len(doc_counts))
    words = F.col("words")

    def extract_span(length: int) -> Column:
        start = (
            F.pmod(
                F.hash("lot", F.lit(length)),
                F.greatest(F.size(words) - length + 1, F.lit(1)),
            )
            + 1
        )
        return F.substring(
            F.concat_ws(" ", F.slice(words, start, length)), 1, _SPAN_CHARACTERS
        )

    return (
        sampled.withColumn("words", matches(F.col("text"), WORD_PATTERN))
        .select(
            "rank",
            "lot",
            "lang",
            F.array(*map(extract_span, _SPAN_WORDS)).alias("spans"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(settings.max_documents)
        .select("lot", "lang", F.explode("spans").alias("span"))
        .collect()
    )


def _embedding_bag_sums(
    embeddings: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the rows of `embeddings` for each bag of `indices`. Batching keeps memory use independent of bag size."""
    sums = np.zeros((len(bounds) - 1, embeddings.shape[1]), embeddings.dtype)
    for start in range(0, len(indices), _EMBEDDING_BATCH_SIZE):
        rows = embeddings.take(indices[start : start + _EMBEDDING_BATCH_SIZE], axis=0)
        first, last = (
            np.searchsorted(bounds, [start, start + len(rows) - 1], "right") - 1
        )
        sums[first : last + 1] += row_sums(
            rows, np.clip(bounds[first : last + 2] - start, 0, len(rows))
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
