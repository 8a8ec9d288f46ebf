import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_bounds
from smeltery.llm.attention import AttentionModel, ModelSettings
from smeltery.llm.lm_scoring import attention_scores
from smeltery.llm.powers import exp2_by_squaring, exponentiate
from smeltery.llm.queries import (
    SCORING_TOKENIZER,
    language_model_scores,
    tokenizer_path,
)
from smeltery.llm.word_scoring import word_scores
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_numbered_documents,
    prose,
    split_words,
)

# Counts are in descending order, so model symbols equal token IDs. The last two IDs are unseen.
TOKEN_COUNTS = np.array([90, 40, 20, 9, 8, 5, 3, 2, 1, 0, 0])
END_TOKEN_ID = 3
SMALL_MODEL_SETTINGS = ModelSettings(width=4, window=6, overlap=2)


@pytest.fixture
def model():
    model = AttentionModel(TOKEN_COUNTS, END_TOKEN_ID, SMALL_MODEL_SETTINGS)
    model.state[0] = np.random.default_rng(0).normal(0, 0.6, model.state[0].shape)
    return model


def reference_log10_prob(
    model: AttentionModel, context: list[int], target: int
) -> float:
    """Compute log10 P(target | context) without batching, masking or windowing."""
    weights = model.weights
    priors = np.append(TOKEN_COUNTS[:9], 1) / (TOKEN_COUNTS.sum() + 1)
    embeddings = (
        weights["token"][np.minimum(context, 9)].astype(float)
        + weights["position"][: len(context)]
    )
    attention = np.exp2(
        embeddings @ (embeddings[-1] @ weights["query"]) / SMALL_MODEL_SETTINGS.width
    )
    hidden = (
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights["value"]
    )
    classes, symbol = model._class_of, min(target, 9)
    class_scores = np.exp2(weights["class"] @ hidden) * np.bincount(classes, priors)
    symbol_scores = (
        np.exp2(weights["output"] @ hidden) * priors * (classes == classes[symbol])
    )
    probability = (
        class_scores[classes[symbol]]
        / class_scores.sum()
        * symbol_scores[symbol]
        / symbol_scores.sum()
    )
    return math.log10(probability / (2 if symbol == 9 else 1))


def reference_word_scores(docs: list[tuple], is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(text, lower=True), None]) for doc_id, text, *_ in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return [
        (doc_id, len(tokens), sum(token in counts for token in tokens), counts.total())
        + (sum(math.log10((counts[token] + 1) / denominator) for token in tokens),)
        for doc_id, tokens in tokenized_docs
    ]


def assert_word_scores(scores_df, expected: list[tuple]) -> None:
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect()
    actual, expected = (
        sorted(map(tuple, records), key=lambda row: (str(row[0]), *row[1:]))
        for records in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-10
    )


@pytest.mark.parametrize(("limit", "error"), [(4, 1e-4), (10, 1e-3)])
def test_exp2_by_squaring_stays_within_error_bound(limit, error):
    values = np.linspace(-limit, limit, 100_001, dtype=np.float32)
    assert np.abs(exp2_by_squaring(values.copy()) / np.exp2(values) - 1).max() < error


def test_exponentiate_is_finite_and_positive_for_extreme_inputs():
    powers = exponentiate(np.array([-200, 0, 200], np.float32))
    assert powers == pytest.approx([1e-15, 1, 1e15], rel=1e-4, abs=0)


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(len(TOKEN_COUNTS)), k=length), END_TOKEN_ID]
        for length in (0, 1, 4, 5, 6, 9, 10, 40, 12_000)
    ]
    stride = SMALL_MODEL_SETTINGS.window - SMALL_MODEL_SETTINGS.overlap

    def reference_score(sequence: list[int]) -> float:
        inputs = [END_TOKEN_ID, *sequence]
        starts = [
            max(0, (position - SMALL_MODEL_SETTINGS.overlap) // stride) * stride
            for position in range(len(sequence))
        ]
        return sum(
            reference_log10_prob(
                model, inputs[start : position + 1], sequence[position]
            )
            for position, start in enumerate(starts)
        )

    scores = model.log10_probabilities(
        np.concatenate(sequences),
        lengths_to_bounds([len(sequence) for sequence in sequences]),
    )
    assert scores == pytest.approx(
        [reference_score(sequence) for sequence in sequences], rel=1e-4
    )


def test_next_token_probabilities_sum_to_one(model):
    def sequence_probability(ids: list[int]) -> float:
        return (
            10 ** model.log10_probabilities(np.array(ids), np.array([0, len(ids)]))[0]
        )

    marginal_probability = sum(
        sequence_probability([1, 0, 5, next_id]) for next_id in range(len(TOKEN_COUNTS))
    )
    assert marginal_probability == pytest.approx(
        sequence_probability([1, 0, 5]), rel=1e-4
    )


def test_gradient_matches_finite_differences(model):
    model.state = model.state.astype(float)
    batch = np.random.default_rng(1).integers(
        10, size=(3, SMALL_MODEL_SETTINGS.window + 1)
    )

    def compute_loss() -> float:
        target_positions = [
            (window, position)
            for window in batch.tolist()
            for position in range(1, len(window))
        ]
        return -math.log2(10) * sum(
            reference_log10_prob(model, window[:position], window[position])
            for window, position in target_positions
        )

    gradient = model.gradient(batch[:, :-1], batch[:, 1:])
    baseline_loss = compute_loss()
    for index in np.ndindex(gradient.shape):
        model.state[0][index] += 1e-6
        assert gradient[index] == pytest.approx(
            (compute_loss() - baseline_loss) / 1e-6, abs=1e-3
        )
        model.state[0][index] -= 1e-6


def test_attention_learns_dependencies_beyond_previous_token():
    # Each sequence contains one of eight token IDs, a filler token, and the same ID again.
    first_ids = np.random.default_rng(0).integers(2, 10, size=40_000)
    ids = np.stack(
        [first_ids, np.ones_like(first_ids), first_ids, np.zeros_like(first_ids)],
        axis=1,
    ).ravel()
    model = AttentionModel(np.bincount(ids), 0, ModelSettings(batch_tokens=512))
    model.learn(ids[400:])
    assert (
        model.log10_probabilities(ids[:400], np.arange(0, 401, 4)).mean()
        > math.log10(1 / 8) - 0.1
    )


def test_averaged_model_scores_held_out_text_above_reversed_text(spark):
    held_out = [prose(1000 + seed, 150) for seed in range(10)]
    texts = [
        *held_out,
        *(text[::-1] for text in held_out),
        *(prose(seed, 150) for seed in range(300)),
    ]
    docs_df = make_documents_df(spark, make_numbered_documents(texts))
    path = tokenizer_path(SCORING_TOKENIZER)

    def score_per_subword(df) -> list[float]:
        scores_df = attention_scores(
            df,
            F.col("doc_id") >= 20,
            path,
            ModelSettings(batch_tokens=256),
            lane_tokens=3000,
        )
        return [
            row.score / row.n_subwords for row in scores_df.orderBy("doc_id").take(20)
        ]

    scores = score_per_subword(docs_df)
    assert min(scores[:10]) > -1.7 and max(scores[10:]) < -3
    assert score_per_subword(docs_df.repartition(3)) == pytest.approx(scores, rel=1e-4)


def test_all_edge_case_documents_are_scored(odd_docs):
    scores = attention_scores(
        odd_docs, F.col("doc_id") > 0, tokenizer_path(SCORING_TOKENIZER)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert {row.n_subwords for row in scores if row.doc_id in (1000, 1001, 1002)} == {1}


def test_subword_distribution_is_uniform_without_training_rows(odd_docs, no_docs):
    path = tokenizer_path(SCORING_TOKENIZER)
    per_subword_scores = [
        row.score / row.n_subwords
        for row in attention_scores(odd_docs, F.lit(False), path).collect()
    ]
    assert per_subword_scores == pytest.approx(
        [-math.log10(50_257)] * len(EDGE_CASE_DOCUMENTS), rel=1e-4
    )
    assert (
        attention_scores(no_docs, F.lit(True), path).isEmpty()
        and word_scores(no_docs, F.lit(True)).isEmpty()
    )
    assert_word_scores(
        word_scores(odd_docs, F.lit(False)),
        reference_word_scores(EDGE_CASE_DOCUMENTS, lambda _: False),
    )


@pytest.mark.parametrize("common_words", [5, 10**5])
def test_word_scores_match_reference_with_broadcast_or_joined_counts(
    odd_docs, no_broadcast, common_words
):
    expected = reference_word_scores(
        EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id is not None and doc_id > 1005
    )
    assert_word_scores(
        word_scores(odd_docs, F.col("doc_id") > 1005, common_words), expected
    )


def test_query_holds_out_one_seventh_of_documents(spark, small_export, sample_docs):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scores_df = language_model_scores(spark, small_export)
    assert_word_scores(scores_df, reference_word_scores(sample_docs, is_training))
    assert all(
        row.held_out != is_training(row.doc_id) and row.score < 0
        for row in scores_df.collect()
    )
