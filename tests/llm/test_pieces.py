import heapq
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.llm.lattice import SCORE_SCALE, Vocabulary
from smeltery.llm.pieces import Segmenter, decode_ids, encode_n_best
from smeltery.llm.queries import PIECE_MODEL, best_segmentations, tokenizer_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose
from tests.support import create_dataframe, rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path.removeprefix("file://")).read_bytes())


@pytest.fixture(scope="module")
def segmenter(path):
    return Segmenter(Path(path.removeprefix("file://")).read_bytes())


def reference_nbest_scores(
    vocabulary: Vocabulary, text: str, n_best: int
) -> list[float]:
    """Compute n-best scores by dynamic programming over the full text, trying each substring as a piece."""
    model = vocabulary.model
    scores = vocabulary.scores
    text, best_scores = model.normalize(text), [[0]]
    for end in range(1, len(text) + 1):
        piece_ids = {
            start: model.piece_to_id(text[start:end])
            for start in range(max(0, end - 16), end)
        }
        edge_scores = {
            start: scores[piece_id]
            for start, piece_id in piece_ids.items()
            if piece_id > vocabulary.byte_ids.max()
        }
        edge_scores.setdefault(
            end - 1, scores[vocabulary.byte_ids[list(text[end - 1].encode())]].sum()
        )
        best_scores.append(
            heapq.nlargest(
                n_best,
                (
                    prefix_score + edge_score
                    for start, edge_score in edge_scores.items()
                    for prefix_score in best_scores[start]
                ),
            )
        )
    return [score / SCORE_SCALE for score in best_scores[-1]]


_TEXT_FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "the",
    "ing",
    "a",
    "aaaa",
    "é",
    "Ж",
    "梦",
    "😀",
    "\U000e0041",
    "1",
    "<s>",
    "<0x41>",
]
_TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
    st.text(st.characters(codec="utf-8", exclude_characters="▁\x00")),
    st.builds(prose, st.integers(0, 99), st.integers(0, 40)),
)


@settings(deadline=None, max_examples=150)
@given(st.lists(_TEXT_STRATEGY, min_size=1, max_size=4), st.integers(1, 12))
def test_nbest_segmentations_are_optimal_distinct_and_lossless(
    vocabulary, segmenter, texts, n_best
):
    text_indices, ranks, scores, ids = segmenter.encode(pa.array(texts), n_best)
    expected = [
        (index, rank, score)
        for index, text in enumerate(texts)
        for rank, score in enumerate(
            reference_nbest_scores(vocabulary, text, n_best), 1
        )
    ]
    assert list(zip(text_indices, ranks, scores)) == expected
    assert len(
        {(index, *piece_ids) for index, piece_ids in zip(text_indices, ids.to_pylist())}
    ) == len(text_indices)
    expected_texts = [texts[index] for index in text_indices]
    assert segmenter.decode(ids).to_pylist() == expected_texts
    assert [
        vocabulary.model.decode(piece_ids) or "" for piece_ids in ids.to_pylist()
    ] == expected_texts


def test_edge_case_documents_round_trip_through_spark(spark, odd_docs, path):
    encoded = (
        encode_n_best(odd_docs, path, 2)
        .withColumn("text", decode_ids(spark, F.col("ids"), path))
        .collect()
    )
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in encoded)
    assert rows((row.doc_id, row.text) for row in encoded if row.rank == 1) == rows(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert [
        (row.rank, row.score, row.ids) for row in encoded if row.doc_id == 1000
    ] == [(1, 0, [])]


def test_nulls_control_ids_and_invalid_utf8_decode_to_valid_text(
    spark, vocabulary, path
):
    word_ids = vocabulary.model.encode("word")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, *word_ids, None, 2],), ([lead_byte_id],)],
    )
    decoded = ids_df.select(decode_ids(spark, F.col("ids"), path)).collect()
    assert [text for (text,) in decoded] == ["", "", "word", "\ufffd"]


def test_literal_word_boundary_marker_is_flagged_as_round_trip_failure(
    spark, no_docs, path
):
    assert (
        not encode_n_best(
            create_dataframe(spark, "doc_id long, text string", [(1, "a▁b")]), path, 1
        )
        .first()
        .round_trip
    )
    assert encode_n_best(no_docs, path).isEmpty()


def test_query_encodes_every_document_losslessly(spark, small_export, sample_docs):
    encoded = best_segmentations(spark, small_export).drop("ids").collect()
    assert all(row.round_trip for row in encoded)
    assert Counter(row.doc_id for row in encoded) == {doc[0]: 3 for doc in sample_docs}
