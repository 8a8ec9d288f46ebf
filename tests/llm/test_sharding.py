import random
import zlib
from collections import Counter, defaultdict

from smeltery.llm.queries import shard_manifest
from smeltery.llm.sharding import (
    ShardSettings,
    assign_shards,
    build_shard_manifest,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_numbered_documents,
    prose,
)
from tests.support import create_dataframe, rows


def get_shard_sizes(assignments: list) -> list[int]:
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return list(sizes.values())


def assert_contiguous_slots(assignments: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_label_propagation_reduces_edge_cut_within_shard_capacity(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(4)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(30)]
    nodes_df = create_dataframe(
        spark, "node long, size long", [(node, 1) for node in range(400)]
    )
    edges_df = create_dataframe(spark, "a long, b long", edges)
    cut_sizes = []
    for rounds in (0, 2, 8):
        shard_by_node = dict(
            assign_shards(nodes_df, edges_df, ShardSettings(4, 0.05, rounds)).collect()
        )
        assert (
            len(shard_by_node) == 400
            and max(Counter(shard_by_node.values()).values()) <= 105
        )
        cut_sizes.append(sum(shard_by_node[a] != shard_by_node[b] for a, b in edges))
    assert (
        cut_sizes[0] > cut_sizes[1] > cut_sizes[2] and cut_sizes[2] < cut_sizes[0] / 2
    )


def test_oversized_duplicate_group_fills_a_shard_without_exceeding_capacity(
    spark, no_broadcast
):
    texts = [prose(0 if doc_id % 3 == 0 else doc_id, 20) for doc_id in range(1500)]
    assignments = build_shard_manifest(
        make_documents_df(spark, make_numbered_documents(texts))
    ).collect()
    assert_contiguous_slots(assignments)
    mean_size = sum(get_shard_sizes(assignments)) / 8
    assert (
        0.98 * mean_size <= min(get_shard_sizes(assignments))
        and max(get_shard_sizes(assignments)) <= 1.01 * mean_size
    )
    assert (
        max(get_shard_sizes([row for row in assignments if row.doc_id % 3 == 0]))
        >= 0.97 * mean_size
    )


def test_linked_documents_are_colocated_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, make_numbered_documents(prose(seed, 30) for seed in range(200))
    )
    edges_df = create_dataframe(
        spark,
        "a long, b long",
        [*((n, n + 100) for n in range(30)), (5, 999), (None, 1), (7, 7)],
    )
    assignments = build_shard_manifest(docs_df, edges_df, ShardSettings(3)).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id + 100] for doc_id in range(30)
    )
    assert rows(
        build_shard_manifest(docs_df.repartition(5), edges_df, ShardSettings(3))
    ) == rows(assignments)


def test_edge_case_documents_are_written_exactly_once(spark, odd_docs, tmp_path):
    write_shards(
        shard_documents(odd_docs, settings=ShardSettings(3)),
        str(tmp_path / "shards"),
        rows_per_file=4,
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_contiguous_slots(written_rows)
    assert rows(row[:5] for row in written_rows) == rows(EDGE_CASE_DOCUMENTS)
    assert all(
        row.size == len((row.text or "").encode()) + 1 and row.node == "clash"
        for row in written_rows
    )


def test_empty_input_returns_no_shards(no_docs):
    assert shard_documents(no_docs).isEmpty()


def test_query_balances_shards_and_colocates_duplicates(
    spark, small_export, sample_docs
):
    assignments = shard_manifest(spark, small_export).collect()
    assert_contiguous_slots(assignments)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text, *_ in sample_docs
    ]
    assert rows(row[:3] for row in assignments) == rows(expected)
    assert len(get_shard_sizes(assignments)) == 8 and max(
        get_shard_sizes(assignments)
    ) <= 1.02 * min(get_shard_sizes(assignments))
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
