import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import punctuation

import pytest

from smeltery.llm.quality import NgramRatios, evaluate_quality, filter_by_quality
from smeltery.llm.queries import quality_evaluations, table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_numbered_documents,
    prose,
    split_words,
)
from tests.support import create_dataframe, plan_of, rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_NGRAM_RATIOS = NgramRatios((0,))


def reference_quality_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def ids(spark, doc_ids):
    return create_dataframe(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \r\n", "#é "], k=length))
        for length in range(90)
    ]
    distinct_words = [f"w{index}" for index in range(45)]
    at_threshold, above_threshold = (
        " ".join([*distinct_words[:length], *distinct_words[:5]]) for length in (45, 44)
    )
    docs = make_numbered_documents(
        [
            at_threshold,
            above_threshold,
            " ".join(distinct_words[:10]),
            " ".join(distinct_words[:9]),
            *texts,
        ]
    )
    quality_df = evaluate_quality(make_documents_df(spark, docs), NEUTRAL_NGRAM_RATIOS)
    assert rows(quality_df.select(*BASE_COLUMNS)) == rows(
        reference_quality_metrics(*doc) for doc in docs
    )
    assert [row.kept for row in quality_df.orderBy("doc_id").take(4)] == [
        True,
        False,
        True,
        False,
    ]


def test_edge_case_metrics_match_reference_and_filter_preserves_columns(
    spark, odd_docs, no_broadcast
):
    ratios = NgramRatios.fit(odd_docs, ids(spark, [1006, 1009, 1009, None, 77]))
    quality_df = evaluate_quality(odd_docs, ratios)
    assert rows(quality_df.select(*BASE_COLUMNS)) == rows(
        reference_quality_metrics(*doc) for doc in EDGE_CASE_DOCUMENTS
    )
    filtered_df = filter_by_quality(odd_docs, ratios)
    assert filtered_df.columns == odd_docs.columns
    assert rows(filtered_df.select("doc_id")) == rows(
        quality_df.where("kept").select("doc_id")
    )


def test_log_ratio_matches_reference_ngram_counts(spark):
    texts = ["good words, here", "good words again", "bad!! words!! bad!!", "here", ""]

    def extract_ngrams(text: str) -> list:
        tokens = re.findall(
            rf"[^\s{re.escape(punctuation)}]+|[{re.escape(punctuation)}]+", text
        )
        return [*tokens, *pairwise(tokens)]

    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log(
                (trusted_counts[ngram] + 0.5)
                / (raw_counts[ngram] * trusted_fraction + 0.5)
            )
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]
    docs_df = make_documents_df(spark, make_numbered_documents(texts))
    results = (
        evaluate_quality(
            docs_df, NgramRatios.fit(docs_df, ids(spark, [0, 1]), prior=0.5)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.log_ratio for row in results] == pytest.approx(
        [sum(doc_ratios) / max(len(doc_ratios), 1) for doc_ratios in log_ratios],
        abs=1e-4,
    )


def test_filter_drops_corrupted_text_and_keeps_unlabelled_clean_text(spark):
    # Every fifth text is corrupted on purpose.
    texts = [
        prose(n, 120).replace(" ", {0: "$$$ ", 5: " | "}.get(n % 10, " "))
        for n in range(200)
    ]
    docs_df = make_documents_df(spark, make_numbered_documents(texts))
    ratios = NgramRatios.fit(docs_df, ids(spark, [n for n in range(80) if n % 5]))
    assert {row.doc_id for row in filter_by_quality(docs_df, ratios).collect()} == {
        n for n in range(200) if n % 5
    }


def test_log_ratios_are_zero_without_trusted_documents(spark, odd_docs, no_docs):
    assert set(NgramRatios.fit(odd_docs, ids(spark, [])).log_ratios) == {0}
    assert evaluate_quality(
        no_docs, NgramRatios.fit(no_docs, ids(spark, [1]))
    ).isEmpty()


def test_query_matches_labels_without_python_udfs_or_shuffle(
    spark, small_export, sample_docs
):
    quality_df = quality_evaluations(spark, small_export)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(quality_df))
    assert rows(quality_df.select(*BASE_COLUMNS)) == rows(
        reference_quality_metrics(*doc) for doc in sample_docs
    )
    labelled_rows = (
        quality_df.where("NOT base_failed")
        .join(table(spark, small_export, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == (row.quality == 1) for row in labelled_rows) >= 0.97 * len(
        labelled_rows
    )
