import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import linking
from smeltery.llm.arrays import unpack
from smeltery.llm.minhash import MinHashSettings, estimated_similarity, compute_sketches
from smeltery.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from smeltery.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_words,
    make_numbered_documents,
    prose,
    split_words,
)
from tests.support import rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_groups(
    docs: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text, *_ in docs}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingles_a
            and 100 * len(shingles_a & shingles_b)
            >= threshold_percent * len(shingles_a | shingles_b)
        ):
            merged_ids = (component_ids[a], component_ids[b])
            component_ids = {
                doc_id: min(merged_ids) if current_id in merged_ids else current_id
                for doc_id, current_id in component_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("changes", [0, 4, 30, 200])
def test_corrected_jaccard_estimate_is_unbiased(bits, changes):
    originals = [prose(seed, 200) for seed in range(60)]
    texts = [*originals, *(replace_words(text, 1, changes) for text in originals)]
    signatures = unpack(
        compute_sketches(pa.array(texts), MinHashSettings(bits=bits))["signature"],
        np.uint64,
    )[0].reshape(120, -1)
    assert signatures.shape[1] * 64 == 256 * bits
    pairs = [(shingles(a, 5), shingles(b, 5)) for a, b in zip(texts[:60], texts[60:])]
    errors = estimated_similarity(signatures[:60], signatures[60:], bits) - [
        len(a & b) / len(a | b) for a, b in pairs
    ]
    assert abs(errors.mean()) < 0.02 and abs(errors).max() < 0.25


@pytest.mark.parametrize("block_rows", [8, 256])
def test_groups_match_all_pairs_reference(spark, no_broadcast, block_rows):
    rng = random.Random(0)
    base_text = prose(0, 120)
    variant_text = replace_words(prose(0, 120), 0, 7)
    clustered_texts = [
        replace_words(text, seed, rng.randrange(6))
        for text in (base_text, variant_text)
        for seed in range(1, 50)
    ]
    edit_chain = [prose(1, 150)]
    for seed in range(25):
        edit_chain.append(replace_words(edit_chain[-1], seed, 2))
    shared_prefix_texts = [
        f"{prose(2, 100)} {prose(100 + index, 12)}" for index in range(30)
    ]
    distinct_words = [f"w{index}" for index in range(22)]
    near_threshold_texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[:19]),
        " ".join(distinct_words[4:]),
    ]
    short_texts = [
        "one",
        "ONE\n",
        "one two",
        "one  two",
        "two one",
        "É",
        "é",
        "",
        None,
        " ",
    ]
    texts = [
        *clustered_texts,
        *edit_chain,
        *shared_prefix_texts,
        *near_threshold_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    docs = make_numbered_documents(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs), MinHashSettings(3, 85), block_rows
    )
    assert rows(groups_df.select(*RESULT_COLUMNS)) == rows(
        reference_duplicate_groups(docs, 3, 85)
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pages = [f"{prose(0, 100)} {prose(seed, 100)}" for seed in range(1, 600)]
    near_duplicate_pages = [
        replace_words(pages[seed % 20], seed, seed % 7) for seed in range(60)
    ]
    docs = make_numbered_documents([*pages, *near_duplicate_pages])
    cross_join_block_counts = []
    regrouped_node_counts = []
    original_cross_join = linking._strays_against_all
    original_spanning_links = linking.spanning_links

    def spy_spanning_links(members, *args):
        regrouped_node_counts.append(members.select("node").distinct().count())
        return original_spanning_links(members, *args)

    def spy_cross_join(unmatched, members):
        cross_join_block_counts.append(
            unmatched.agg(F.max("stray_blocks")).first()[0] or 0
        )
        return original_cross_join(unmatched, members)

    monkeypatch.setattr(linking, "_strays_against_all", spy_cross_join)
    monkeypatch.setattr(linking, "spanning_links", spy_spanning_links)
    # Short LSH bands hash about 1/8 of the pages (roughly 40 blocks) into a single bucket per band.
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs),
        MinHashSettings(3, 85, max_miss=1e-30),
        block_rows=2,
    )
    assert rows(groups_df.select(*RESULT_COLUMNS)) == rows(
        reference_duplicate_groups(docs, 3, 85)
    )
    assert max(cross_join_block_counts) <= 16
    assert 0 < sum(regrouped_node_counts) <= len(near_duplicate_pages) + 20


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = {(1011, prose(4, 70)), (2**62, prose(1, 60)), (None, prose(1, 60))}
    assert rows(deduplicated_df.select("doc_id", "text")) == rows(
        {doc[:2] for doc in EDGE_CASE_DOCUMENTS} - duplicates
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_all_pairs_reference(spark, small_export, sample_docs):
    assert rows(near_duplicates(spark, small_export).select(*RESULT_COLUMNS)) == rows(
        reference_duplicate_groups(sample_docs, 3, 85)
    )
