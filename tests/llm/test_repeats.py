import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.corpus import KEY, select_keyed_docs
from smeltery.llm.queries import substring_dedup_summary
from smeltery.llm.repeats import deduplicate_substrings, remove_duplicate_spans
from smeltery.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.support import (
    make_documents_df,
    replace_words,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


def reference_remove_repeats(docs: list[tuple], min_length: int) -> list[tuple]:
    """Scan documents in order with a sliding window and remove the bytes of any previously seen window."""
    seen, results = set(), {}
    for doc_id, text, *_ in docs:
        if (doc_id, text) not in results:
            data = (text or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - min_length + 1):
                if data[start : start + min_length] in seen:
                    removal_mask[start : start + min_length] = b"\1" * min_length
                seen.add(data[start : start + min_length])
            spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
            results[doc_id, text] = (
                doc_id,
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
    return [results[doc[:2]] for doc in docs]


def run_repeat_removal(df, *args):
    results = remove_duplicate_spans(df, *args).collect()
    return rows(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def build_suffix_and_lcp_arrays(
    text: bytes, group_bounds: list[int], bases=HASH_BASES
) -> tuple[list[int], list[int]]:
    starts = np.arange(len(text))
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        np.array(group_bounds),
        bases,
    )
    return suffix_array.tolist(), lcp_array.tolist()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=200).map(bytes),
    st.sets(st.integers(0, 200)),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, group_bounds):
    group_bounds = sorted(
        {0, len(text), *(bound for bound in group_bounds if bound < len(text))}
    )
    suffix_array = [
        start
        for group in pairwise(group_bounds)
        for start in sorted(range(*group), key=lambda start: text[start:])
    ]
    lcp_array = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([0, *suffix_array])
    ]
    assert build_suffix_and_lcp_arrays(text, group_bounds) == (
        suffix_array,
        [-1 if index in group_bounds else n for index, n in enumerate(lcp_array)],
    )


def test_hash_collision_is_detected_and_sort_retries_with_next_base():
    # With hash base 1, all anagrams collide.
    text = bytes(random.Random(0).choices(b"ab", k=300))
    with pytest.raises(ArithmeticError):
        build_suffix_and_lcp_arrays(text, [0, 300], [1])
    assert build_suffix_and_lcp_arrays(text, [0, 300], [1, *HASH_BASES])[0] == sorted(
        range(300), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(("length", "block_rows"), [(100, 4096), (100, 6), (7, 40)])
def test_span_removal_matches_sliding_window_reference(
    spark, no_broadcast, length, block_rows
):
    rng = random.Random(0)
    passage = prose(0, 60, "cc")
    excerpts = [passage[rng.randrange(40) : -rng.randrange(1, 40)] for _ in range(40)]
    texts = [
        f"{prose(n, rng.randrange(30))}{excerpt}{n}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{prose(n, 20)} {passage[:55]} {prose(-n, 20, 'bb')}" for n in range(100, 130)
    ]
    texts += [replace_words(prose(1, 150, "bb"), seed, seed % 4) for seed in range(12)]
    texts += [
        "ab" * 300,
        "ba" * 60,
        "x" * 100,
        "x" * 101,
        "y" * 99,
        "y" * 99,
        "😀é" * 80,
        prose(2, 40) * 3,
        "",
        None,
    ]
    digits = "".join(map(str, range(100, 200)))
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"[{digits[100:200]}]",
        digits[230:],
        digits[:50],
    ]
    rng.shuffle(texts)
    docs = make_numbered_documents(texts)
    assert run_repeat_removal(
        make_documents_df(spark, docs[::-1]).repartition(3), length, block_rows
    ) == rows(reference_remove_repeats(docs, length))


def test_edge_case_documents_are_deduplicated_in_key_order(odd_docs):
    sorted_docs = [
        tuple(row)
        for row in select_keyed_docs(odd_docs)
        .orderBy(*KEY)
        .select("doc_id", "text")
        .collect()
    ]
    assert run_repeat_removal(odd_docs) == rows(
        reference_remove_repeats(sorted_docs, 100)
    )


def test_identical_rows_are_treated_as_one_document(spark):
    docs = make_numbered_documents([prose(0, 80) + "z" * 150]) * 30
    assert run_repeat_removal(
        make_documents_df(spark, docs).repartition(4), 100, 4
    ) == rows(reference_remove_repeats(docs, 100))


def test_deduplication_preserves_valid_utf8_and_schema(spark):
    passage = prose(0, 40)
    # The characters adjacent to the passage share one of their two UTF-8 bytes across documents.
    texts = [f"one é{passage}é", f"two ĩ{passage}è end", passage, "untouched", "", None]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_numbered_documents(texts))
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (0, texts[0], len(texts[0])),
        (1, "two ĩè end", 10),
        (3, "untouched", 9),
        (4, "", 0),
        (5, None, None),
    ]
    assert rows(deduplicated_df.select("doc_id", "text", "n_chars")) == rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_spans(no_docs).isEmpty()


def test_query_returns_sha256_of_retained_bytes(spark, small_export, sample_docs):
    assert rows(substring_dedup_summary(spark, small_export)) == rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_repeats(
            sorted(sample_docs), 100
        )
    )
