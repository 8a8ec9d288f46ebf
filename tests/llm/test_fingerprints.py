import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from smeltery.llm.fingerprints import Lexicon, fingerprints, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_words,
    make_numbered_documents,
    prose,
)
from tests.support import create_dataframe, plan_of

CORPUS = [prose(seed, 150) for seed in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(make_documents_df(spark, make_numbered_documents(CORPUS)))


def compute_fingerprints(spark, lexicon: Lexicon, texts: list[str]) -> list[str]:
    fingerprints_df = fingerprints(
        make_documents_df(spark, make_numbered_documents(texts)), lexicon
    )
    return [row.fingerprint for row in fingerprints_df.orderBy("doc_id").collect()]


def mean_similarity(spark, left: list[str], right: list[str]) -> float:
    pairs_df = create_dataframe(spark, "a string, b string", zip(left, right))
    return pairs_df.agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b")))).first()[
        0
    ]


def equivalence_classes(values: list) -> set[frozenset]:
    indices_by_value = defaultdict(set)
    for index, value in enumerate(values):
        indices_by_value[value].add(index)
    return set(map(frozenset, indices_by_value.values()))


@pytest.mark.parametrize("shuffled_lexicon", [False, True])
def test_fingerprints_match_iff_lexicon_terms_match(
    spark, lexicon, request, shuffled_lexicon
):
    if shuffled_lexicon:
        request.getfixturevalue("no_broadcast")
    doc_frequencies = Counter(term for text in CORPUS for term in set(text.split()))
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if count >= 2 and math.log(300 / count) >= math.log(5)
    }
    assert lexicon.terms.count == len(lexicon_terms)

    texts = CORPUS[:30] + [
        replace_words(text, seed, 1) for seed, text in enumerate(CORPUS[:30])
    ]
    texts += [
        ", ".join(random.Random(0).sample(text.upper().split(), 150)) + " ka typo"
        for text in CORPUS[:10]
    ]
    expected = equivalence_classes(
        [
            frozenset(re.findall(r"\w+", text.lower())) & frozenset(lexicon_terms)
            for text in texts
        ]
    )
    assert 30 < len(expected) < 60
    assert equivalence_classes(compute_fingerprints(spark, lexicon, texts)) == expected


def test_similarity_decreases_with_edit_size(spark, lexicon):
    originals = compute_fingerprints(spark, lexicon, CORPUS)
    edited_versions = [
        compute_fingerprints(
            spark, lexicon, [replace_words(text, 0, changes) for text in CORPUS]
        )
        for changes in (0, 5, 25, 75)
    ]
    similarities = [
        mean_similarity(spark, originals, candidates)
        for candidates in (*edited_versions, originals[1:])
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.5 and similarities[-1] < 0.02


def test_half_replaced_text_is_more_similar_than_unrelated_text(spark, lexicon):
    half_replaced_texts = [
        " ".join([*text.split()[:75], prose(1000 + index, 75)])
        for index, text in enumerate(CORPUS)
    ]
    originals = compute_fingerprints(spark, lexicon, CORPUS)
    edited = compute_fingerprints(spark, lexicon, half_replaced_texts)
    triples_df = create_dataframe(
        spark, "a string, b string, c string", zip(originals, edited, originals[1:])
    )
    matched_df = triples_df.where(
        fingerprint_similarity(F.col("a"), F.col("b"))
        > fingerprint_similarity(F.col("a"), F.col("c"))
    )
    assert matched_df.count() > 0.75 * len(CORPUS)


def test_edge_case_fingerprints_match_iff_texts_match(spark, odd_docs):
    result = fingerprints(
        odd_docs.withColumn("original", F.col("text")),
        Lexicon.fit(odd_docs),
        carry=["original"],
    )
    assert not re.search("Python|Arrow|Pandas", plan_of(result))
    result = result.collect()
    assert len(result) == len(set(EDGE_CASE_DOCUMENTS))
    fingerprint_values = [row.fingerprint for row in result]
    assert equivalence_classes(fingerprint_values) == equivalence_classes(
        [row.original or "" for row in result]
    )
    assert mean_similarity(spark, fingerprint_values, fingerprint_values) == 1


def test_empty_input_returns_no_fingerprints(no_docs):
    assert fingerprints(no_docs, Lexicon.fit(no_docs)).isEmpty()
