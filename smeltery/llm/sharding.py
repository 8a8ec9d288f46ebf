"""Partition documents into evenly sized shards, co-locating linked documents where possible.

Uses balanced label propagation (Ugander and Backstrom, 2013). Linked nodes start evenly distributed. Each round
uses joins to count a node's neighbours per shard and proposes a move to the shard with the most. Moves are approved
in descending order of gain, subject to shard capacity. Unlinked nodes don't affect the edge cut, so they are
assigned last to balance shard sizes. Only totals over a bounded number of hash buckets are collected to the driver.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from smeltery.llm.corpus import KEY, key_columns, text_or_empty
from smeltery.llm.offsets import with_offset
from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.sources.files import from_records
from smeltery.validation import require_columns

_BUCKETS_PER_SHARD = 512
_MAX_BUCKETS = 2**17


@dataclass(frozen=True)
class ShardSettings:
    """Moves may fill a shard to `1 + slack` times the mean size. Iteration stops at convergence or `max_rounds`."""

    shards: int = 8
    slack: float = 0.01
    max_rounds: int = 10

    def __post_init__(self) -> None:
        if self.shards < 1 or self.slack < 0:
            raise ValueError("there must be a shard, and the slack can't be negative")


def shard_documents(
    docs: DataFrame,
    links: DataFrame | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), `shard` and `slot` to `docs` (doc_id, text), replacing them if present.

    `links` (a, b) holds pairs of ids to co-locate; by default, identical texts are linked. Slots in each shard are
    contiguous from 0, in hash order. A group too large for one shard fills it, and its remaining edges stay cut.

    Null texts are treated as empty and have size 1. Texts are never split, so one that exceeds the target shard size
    causes skew. Ids may be null or duplicated: every row gets a slot, and rows with the same id and text share a
    shard. Links to unknown ids are ignored. Empty input produces empty output.
    """
    assignments = (
        build_shard_manifest(docs, links, settings)
        .select(*KEY, "size", "shard")
        .distinct()
    )
    keyed_docs = docs.drop("size", "shard", "slot").select(
        *key_columns(), F.struct("*").alias("row")
    )
    rows = keyed_docs.join(materialize_table(assignments, "shards").for_join(), KEY)
    return with_offset(rows, "slot", "shard", KEY, F.lit(1)).select(
        "row.*", "size", "shard", "slot"
    )


def build_shard_manifest(
    docs: DataFrame,
    links: DataFrame | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Build the `shard_documents` manifest (`KEY`, doc_id, size, text_crc32, shard, slot) without shuffling text."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    text = text_or_empty()
    metadata = docs.select(
        *key_columns(),
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    # A node hash collision is harmless: it only puts both documents in the same shard.
    rows = materialize_table(
        metadata.withColumn("node", F.xxhash64(*KEY)), "documents"
    ).rows
    edges = (
        _build_duplicate_edges(rows)
        if links is None
        else _resolve_id_edges(rows, links)
    )
    assignments = materialize_table(
        assign_shards(rows.select("node", "size"), edges, settings), "shards"
    )
    return with_offset(
        rows.join(assignments.for_join(), "node").drop("node"),
        "slot",
        "shard",
        KEY,
        F.lit(1),
    )


def assign_shards(
    nodes: DataFrame, links: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return (node, shard) for `nodes` (node, size) and undirected `links` (a, b), summing duplicate nodes' sizes."""
    node_sizes = materialize_table(
        nodes.groupBy("node").agg(F.sum("size").alias("size")),
        "nodes",
        total=F.sum("size"),
    )
    capacity = (
        (node_sizes.measured["total"] or 0) / settings.shards * (1 + settings.slack)
    )
    symmetric_links = (
        links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    )
    edges = materialize_table(symmetric_links.toDF("node", "neighbour"), "edges").rows

    shard_sizes = [0] * settings.shards
    linked = materialize_table(
        node_sizes.rows.join(edges.select("node").distinct(), "node"), "linked"
    ).rows
    assignments = materialize_table(
        _assign_least_loaded_shards(linked, shard_sizes), "placed"
    )
    for round_number in range(settings.max_rounds):
        proposals = _propose_moves(assignments, edges, round_number)
        if not proposals.count:
            break
        requests = _select_move_requests(
            proposals, edges, round_number, settings.shards
        )
        batches = (
            requests.rows.groupBy("shard", "target", "grade", "lot")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        approved = _approve_moves(batches, shard_sizes, capacity)
        if not approved:
            break
        assignments = _apply_moves(assignments, requests, approved)
    unlinked = _assign_least_loaded_shards(
        node_sizes.rows.join(assignments.for_join(), "node", "left_anti"), shard_sizes
    )
    return assignments.rows.unionByName(unlinked).select("node", "shard")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write `shard_documents` output to a new folder, partitioned by `shard=/part=` with consecutive slots per file."""
    partitioned = sharded.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.parquet(
        path, partitionBy=["shard", "part"]
    )


def _build_duplicate_edges(rows: DataFrame) -> DataFrame:
    """Build edges that connect each group of identical texts as a star graph."""
    group_keys = ["text_key", "text_crc32", "size"]
    hubs = (
        rows.groupBy(*group_keys)
        .agg(F.min("node").alias("b"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return materialize_table(hubs, "hubs").looked_up_by(
        rows.select(*group_keys, F.col("node").alias("a")), group_keys
    )


def _resolve_id_edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    nodes = materialize_table(
        rows.groupBy("doc_id").agg(F.min("node").alias("node")), "ids"
    )
    source_resolved = nodes.looked_up_by(
        links.select(F.col("a").alias("doc_id"), "b"), ["doc_id"]
    )
    resolved = nodes.looked_up_by(
        source_resolved.select(F.col("node").alias("a"), F.col("b").alias("doc_id")),
        ["doc_id"],
    )
    return resolved.select("a", F.col("node").alias("b"))


def _assign_least_loaded_shards(nodes: DataFrame, shard_sizes: list[int]) -> DataFrame:
    """Assign hash buckets of nodes, largest first, to the least loaded `shard`. Updates `shard_sizes` in place."""
    bucketed = nodes.withColumn(
        "lot",
        _hash_bucket(
            0,
            max(
                min(_BUCKETS_PER_SHARD * len(shard_sizes), _MAX_BUCKETS),
                len(shard_sizes),
            ),
        ),
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(shard_sizes))
    assignments = []
    for bucket, size in sorted(
        bucketed.groupBy("lot").sum("size").collect(), key=lambda row: (-row[1], row[0])
    ):
        shard = load_heap[0][1]
        shard_sizes[shard] += size
        heapq.heapreplace(load_heap, (shard_sizes[shard], shard))
        assignments.append({"lot": bucket, "shard": shard})
    return bucketed.join(
        F.broadcast(
            from_records(nodes.sparkSession, assignments, "lot int, shard int")
        ),
        "lot",
    ).drop("lot")


def _propose_moves(
    assignments: MaterializedTable, edges: DataFrame, round_number: int
) -> MaterializedTable:
    """Find the nodes that would `gain` co-located neighbours by moving to a `target` shard."""
    edges_with_shard = assignments.looked_up_by(edges, ["node"])
    neighbours = edges_with_shard.select(
        F.col("neighbour").alias("node"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        neighbours.groupBy("node", "target")
        .count()
        .join(assignments.for_join(), "node")
    )
    local_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_target = F.max_by(
        "target", F.struct("count", F.xxhash64("node", "target", F.lit(round_number)))
    )
    return materialize_table(
        neighbour_counts.groupBy("node", "size", "shard")
        .agg(best_target.alias("target"), (F.max("count") - local_count).alias("gain"))
        .filter("gain > 0")
        .withColumn(
            "urgency",
            F.struct(
                "gain", F.xxhash64("node", F.lit(round_number)).alias("lot"), "node"
            ),
        ),
        "wishes",
    )


def _select_move_requests(
    proposals: MaterializedTable, edges: DataFrame, round_number: int, n_shards: int
) -> MaterializedTable:
    """Select non-conflicting proposals, and add their log2 gain tier (`grade`) and hash bucket (`lot`).

    When two neighbours both propose a move, only the one with the higher gain is eligible. Gains then stay valid
    whichever requests are approved, so every move reduces the edge cut.
    """
    neighbour_priorities = (
        proposals.looked_up_by(edges, ["node"])
        .groupBy(F.col("neighbour").alias("node"))
        .agg(F.max("urgency").alias("rival"))
    )
    eligible = proposals.rows.join(neighbour_priorities, "node", "left").filter(
        "rival IS NULL OR rival < urgency"
    )
    bucket = _hash_bucket(round_number + 1, max(1, _MAX_BUCKETS // (8 * n_shards**2)))
    requests = eligible.withColumns(
        {"grade": F.log2("gain").cast("int"), "lot": bucket}
    ).drop("urgency", "rival")
    return materialize_table(requests, "requests")


def _apply_moves(
    assignments: MaterializedTable, requests: MaterializedTable, approved: list[dict]
) -> MaterializedTable:
    """Return the shard assignments after applying the approved batches of moves."""
    batches = from_records(
        assignments.rows.sparkSession,
        approved,
        "shard int, target int, grade int, lot int",
    )
    with_requests = assignments.rows.join(
        requests.for_join().select("node", "target", "grade", "lot"), "node", "left"
    )
    with_approvals = with_requests.join(
        F.broadcast(batches.withColumn("new_shard", F.col("target"))),
        batches.columns,
        "left",
    )
    return materialize_table(
        with_approvals.select(
            "node", "size", F.coalesce("new_shard", "shard").alias("shard")
        ),
        "placed",
    )


def _approve_moves(
    batches: list[Row], shard_sizes: list[int], capacity: float
) -> list[dict]:
    """Return the batches of move requests that fit within the shard quotas. Updates `shard_sizes` in place.

    All batches are tentatively approved, so full shards can swap nodes. A shard over its quota then rolls back
    its lowest-gain incoming batches, which may in turn push their source shards over quota.
    """
    quotas = [max(capacity, load) for load in shard_sizes]
    incoming = defaultdict(list)
    for batch in sorted(
        batches, key=lambda batch: (-batch.grade, batch.size, batch.lot, batch.shard)
    ):
        incoming[batch.target].append(batch)
        shard_sizes[batch.shard] -= batch.size
        shard_sizes[batch.target] += batch.size
    pending_shards = sorted(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while shard_sizes[shard] > quotas[shard]:
            batch = incoming[shard].pop()
            shard_sizes[shard] -= batch.size
            shard_sizes[batch.shard] += batch.size
            pending_shards.append(batch.shard)
    return [batch.asDict() for approved in incoming.values() for batch in approved]


def _hash_bucket(seed: int, n_buckets: int) -> Column:
    return F.pmod(F.hash("node", F.lit(seed)), F.lit(n_buckets))
