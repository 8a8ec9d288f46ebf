"""Quality filtering with built-in Spark functions only.

Two base rules reject texts that are too short or too repetitive. The rest are scored by the mean
log-likelihood ratio of their hashed unigrams and bigrams under two multinomials, one fitted on trusted
documents and one on the whole corpus (Xie et al., "Data selection via importance resampling", 2023).
Fitting takes one pass, with a shuffle bounded by the number of buckets. Scoring needs no shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    matches,
    text_or_empty,
)
from smeltery.llm.steps import materialize_table
from smeltery.validation import require_columns

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION = "".join(f"\\{char}" for char in punctuation)
# Tokenize each run of ASCII punctuation separately, so it counts the same regardless of the adjacent word.
_TOKEN_PATTERN = f"[^{WHITESPACE_CHARS}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_REPEAT_WORDS = 5
# Log ratios are fixed-point, in units of 1 / _PRECISION, so sums are exact and results don't depend on rounding.
_PRECISION = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: minimum word count, maximum percentage of repeated words and minimum mean log ratio.

    The default `min_log_ratio` rejects texts whose n-grams are, on average, over 25% less likely in trusted documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = math.log(0.75)


@dataclass(frozen=True)
class NgramRatios:
    """Log ratio of each hash bucket's probability in trusted documents to its probability in the whole corpus."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        bucket_bits: int = 14,
        prior: float = 10.0,
    ) -> "NgramRatios":
        """Fit the ratios from n-gram counts over all `docs` (doc_id, text) and those whose `doc_id` is in `trusted`.

        Each bucket's trusted count is divided by its expected count under the corpus distribution. `prior` is added
        to both for smoothing, so sparse buckets get a ratio near 1. With no trusted documents, all ratios are 1.
        """
        require_columns(docs, ["doc_id", "text"], "the documents")
        trusted_ids = materialize_table(
            trusted.select("doc_id", F.lit(1).alias("is_trusted")).dropna().distinct(),
            "trusted",
        )
        counts = (
            _explode_ngrams(
                docs.select("doc_id", "text").join(
                    trusted_ids.for_join(), "doc_id", "left"
                ),
                "is_trusted",
            )
            .groupBy(_bucket(F.col("ngram"), 2**bucket_bits).alias("bucket"))
            .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
            .collect()
        )
        trusted_fraction = sum(row.trusted for row in counts) / max(
            sum(row.raw for row in counts), 1
        )
        log_ratios = [0] * 2**bucket_bits
        for row in counts:
            ratio = (row.trusted + prior) / (row.raw * trusted_fraction + prior)
            log_ratios[row.bucket] = round(_PRECISION * math.log(ratio))
        return cls(tuple(log_ratios))

    def mean_log_ratio(self, text: Column) -> Column:
        """Return the mean natural log ratio of a text's n-grams, or 0 if it has none."""
        lookup_table = F.from_json(
            F.lit(json.dumps(self.log_ratios, separators=(",", ":"))), "array<long>"
        )

        def compute_mean(tokens: Column, ratios: Column) -> Column:
            def get_ratio(ngram: Column) -> Column:
                return ratios[_bucket(ngram, len(self.log_ratios))]

            next_tokens = F.slice(tokens, 2, F.size(tokens))
            scores = F.transform(
                next_tokens,
                lambda token, i: get_ratio(token)
                + get_ratio(_combine_hashes(tokens[i], token, 1)),
            )
            total = F.aggregate(
                scores, get_ratio(tokens[0]), lambda acc, score: acc + score
            )
            return F.when(
                F.size(tokens) > 0, total / (2 * F.size(tokens) - 1) / _PRECISION
            ).otherwise(0.0)

        return let(
            lookup_table,
            lambda ratios: let(
                _hashes(matches(text, _TOKEN_PATTERN)),
                lambda tokens: compute_mean(tokens, ratios),
            ),
        )


def evaluate_quality(
    docs: DataFrame, ratios: NgramRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of `docs` (doc_id, text).

    Returns doc_id, `n_words`, `word_chars` (code points in words), `n_symbols` (characters in #*$%&|<>),
    `n_dup_lines` (lines that contain a word and duplicate an earlier line), `n_repeat_words` (words in a 5-gram that
    occurs more than once in the text), `base_failed`, `kept` and the mean `log_ratio`. Thresholds are inclusive.

    Null or empty texts have no words and fail. Long texts are not truncated. Rows are evaluated independently,
    regardless of their ids or duplicates. Empty input produces empty output, and other columns are ignored.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = F.col("counts")
    metrics = docs.select(
        "doc_id",
        _word_counts(text).alias("counts"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).alias(
            "n_dup_lines"
        ),
        ratios.mean_log_ratio(text).alias("log_ratio"),
    )
    return metrics.select(
        "doc_id",
        *[counts[name].alias(name) for name in ("n_words", "word_chars")],
        *[F.col(name).cast("long") for name in ("n_symbols", "n_dup_lines")],
        counts["n_repeat_words"].alias("n_repeat_words"),
        _fails_base_rules(counts, rules).alias("base_failed"),
        _passes_quality_rules(counts, F.col("log_ratio"), rules).alias("kept"),
        "log_ratio",
    )


def filter_by_quality(
    docs: DataFrame, ratios: NgramRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all columns."""
    text = text_or_empty()
    return docs.filter(
        let(
            _word_counts(text),
            lambda counts: _passes_quality_rules(
                counts, ratios.mean_log_ratio(text), rules
            ),
        )
    )


def _passes_quality_rules(
    counts: Column, log_ratio: Column, rules: QualityRules
) -> Column:
    return ~_fails_base_rules(counts, rules) & (log_ratio >= rules.min_log_ratio)


def _fails_base_rules(counts: Column, rules: QualityRules) -> Column:
    n_words = counts["n_words"]
    return (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )


def _bucket(ngram: Column, n_buckets: int) -> Column:
    """Map an n-gram hash to its bucket. `n_buckets` must be a power of two."""
    return ngram.bitwiseAND(n_buckets - 1)


def _explode_ngrams(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit one row per unigram and bigram, hashed as `ngram`. Exploding first allows codegen, which lambdas don't."""
    tokens = docs.select(
        *keep_cols, matches(text_or_empty(), _TOKEN_PATTERN).alias("token")
    )
    pairs = F.inline(
        F.arrays_zip("token", F.slice("token", 2, F.size("token")).alias("next"))
    )
    bigram = F.when(
        F.col("next").isNotNull(), _combine_hashes(F.hash("token"), F.hash("next"), 1)
    )
    ngrams = F.explode(F.array(F.hash("token"), bigram)).alias("ngram")
    return (
        tokens.select(*keep_cols, pairs)
        .select(*keep_cols, ngrams)
        .filter("ngram IS NOT NULL")
    )


def _hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.hash(token))


def _combine_hashes(left: Column, right: Column, distance: int) -> Column:
    """Combine the hashes of two n-grams that start `distance` tokens apart. This is much cheaper than rehashing."""
    return F.shiftrightunsigned(left, distance).bitwiseXOR(right)


def _combine_shifted_hashes(
    left_hashes: Column, right_hashes: Column, distance: int
) -> Column:
    """Combine each `left_hashes[i]` with `right_hashes[i + distance]`. Both arrays must be bound with `let`."""
    shifted = F.slice(right_hashes, distance + 1, F.size(right_hashes))
    return F.transform(
        shifted, lambda right, i: _combine_hashes(left_hashes[i], right, distance)
    )


def _word_counts(text: Column) -> Column:
    return let(
        matches(text, WORD_PATTERN),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated 5-gram. Only 5-grams with duplicate hashes are compared as strings."""

    def hash_ngrams(unigrams: Column) -> Column:
        fourgrams = let(
            _combine_shifted_hashes(unigrams, unigrams, 1),
            lambda bigrams: _combine_shifted_hashes(bigrams, bigrams, 2),
        )
        return let(
            fourgrams, lambda prefixes: _combine_shifted_hashes(prefixes, unigrams, 4)
        )

    def count_verified_repeats(hashes: Column) -> Column:
        packed = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash.cast("long"), 32) + start,
        )
        candidates = F.transform(
            _keep_duplicated_items(packed, lambda item: F.shiftright(item, 32)),
            unpack_ngram,
        )
        return let(
            F.sort_array(
                _keep_duplicated_items(candidates, lambda item: item["run"])["start"]
            ),
            count_covered_words,
        )

    def unpack_ngram(packed: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            text = F.concat_ws(
                " ", *[words[start + offset] for offset in range(_REPEAT_WORDS)]
            )
            return F.struct(text.alias("run"), start.alias("start"))

        return let(packed.bitwiseAND(2**32 - 1).cast("int"), build_ngram)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WORDS))
        )

    def count_repeats(hashes: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            count_verified_repeats(hashes),
        ).otherwise(0)

    return let(let(_hashes(words), hash_ngrams), count_repeats)


def _keep_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. `key` must be the items' leading sort key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, F.size(sorted_items))
        match_indices = F.transform(
            next_items,
            lambda item, i: F.when(key(item) == key(sorted_items[i]), i).otherwise(-1),
        )
        pairs = F.transform(
            F.array_remove(match_indices, -1), lambda i: F.array(i, i + 1)
        )
        return F.transform(
            F.array_distinct(F.flatten(pairs)), lambda i: sorted_items[i]
        )

    return let(F.sort_array(items), find_adjacent_duplicates)
