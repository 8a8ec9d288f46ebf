import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltery.llm.byte_pairs import text_encoder
from smeltery.llm.packing import RoundRobin, pack_documents, assemble_sequences
from smeltery.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from smeltery.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    prose,
)
from tests.support import rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def definition(path):
    return Path(path.removeprefix("file://")).read_bytes()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def mixed(spark):
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return make_documents_df(
        spark,
        [
            make_document(n, prose(n, 40 + n % 90), source=sources[n % 10])
            for n in range(120)
        ],
    )


def assert_full_windows(pieces: list, window_size: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def tokens_by_window(pieces: list) -> list[Counter]:
    window_counts = defaultdict(Counter)
    for piece in pieces:
        window_counts[piece.sequence_id][piece.source] += piece.length
    return [window_counts[sequence_id] for sequence_id in sorted(window_counts)]


_TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1ca1!😀",
    "  ",
    "Zé",
    "'s",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(definition, ids_of, texts):
    ids, bounds = text_encoder(definition).encode(pa.array(texts), 0)
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(pa.compute.binary_reverse, capacity=400)
    for seed in range(20):
        words = prose(seed, 50).encode().split()
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


@pytest.mark.parametrize("grain", [1, 8])
def test_schedule_matches_deficit_round_robin_simulation(grain):
    totals = np.array([900, 1000, 37, 5])
    schedule = RoundRobin.of(totals, np.array([5, 2.5, 0.3, 0.01]), 64, grain)
    deficits, sent = [Fraction(0)] * 4, [0] * 4
    for round_index in range(400):
        for queue, quantum in enumerate(schedule.quanta.tolist()):
            assert (
                schedule.sent_by_others(np.array([queue]), np.array([round_index]))
                == sum(sent) - sent[queue]
            )
            deficits[queue] += Fraction(quantum, 2**16)
            while deficits[queue] >= grain and sent[queue] < totals[queue]:
                assert schedule.round_of(queue, sent[queue]) == round_index
                deficits[queue] -= grain
                sent[queue] = min(sent[queue] + grain, totals[queue])
            assert schedule.sent(queue, round_index + 1) == sent[queue]
    assert sent == totals.tolist()


def test_edge_case_tokens_are_packed_exactly_once(odd_docs, path, ids_of, no_broadcast):
    pieces = pack_documents(odd_docs, path, window=128).collect()
    assert_full_windows(pieces, 128)
    packed_token_counts = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert packed_token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )


def test_windows_match_corpus_source_mix_regardless_of_partitioning(mixed, path):
    pieces = pack_documents(mixed, path, window=256).collect()
    window_counts = tokens_by_window(pieces)
    totals = sum(window_counts, Counter())
    for source_counts in window_counts[:-1]:
        assert all(
            abs(source_counts[source] - 256 * total / totals.total()) <= 3
            for source, total in totals.items()
        )
    assert rows(pack_documents(mixed.repartition(5), path, window=256)) == rows(pieces)


def test_weights_apply_until_source_is_exhausted_then_packing_continues(mixed, path):
    pieces = pack_documents(
        mixed, path, window=100, weights={"web": 2, "books": 1, "code": 1}
    ).collect()
    assert_full_windows(pieces, 100)
    window_counts = tokens_by_window(pieces)
    assert window_counts[:50] == [{"web": 50, "books": 25, "code": 25}] * 50
    assert "code" not in window_counts[-1]
    with pytest.raises(ValueError, match="code"):
        pack_documents(mixed, path, weights={"web": 1, "books": 1})


def test_queue_limit_and_coarse_granularity_preserve_all_tokens(mixed, path, ids_of):
    pieces_df = pack_documents(mixed, path, window=32, grain=24, max_queues=1)
    assert_full_windows(pieces_df.collect(), 32)
    windows = (
        assemble_sequences(pieces_df, 32, pad_id=7).orderBy("sequence_id").collect()
    )
    ids = np.frombuffer(b"".join(window.ids for window in windows), "<u4").tolist()
    expected = [token for row in mixed.collect() for token in ids_of(row.text)]
    assert len(ids) == 32 * len(windows) and set(ids[len(expected) :]) <= {7}
    assert Counter(ids[: len(expected)]) == Counter(expected)


def test_empty_input_returns_no_pieces(no_docs, path):
    assert pack_documents(no_docs, path).collect() == []


def test_query_returns_checksum_for_each_piece(
    spark, small_export, sample_docs, ids_of
):
    pieces = packed_pieces(spark, small_export).collect()
    assert_full_windows(pieces, 1024)
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text, *_ in sample_docs
    }
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
