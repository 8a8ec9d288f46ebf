"""Link group members using an expensive pairwise matcher, without enumerating all pairs.

A group that fits in one block is compared within one task. A larger group is hash-partitioned into blocks, and
its center (the most central member) is replicated to each. Members connected to the center within their block
are connected to each other and need no further comparisons. Only the remaining outliers are compared against
all blocks. A huge group of near-duplicates thus takes linear work, and connectivity is preserved for any group.

A group with many outliers would still take quadratic work, so the caller can regroup its members instead.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.llm.tasks import Columns, map_groups
from smeltery.operators.unions import union_all

_BLOCK_BYTES = 2**20
_OUTLIER_BLOCK_THRESHOLD = 16
_EDGE_SCHEMA = "group long, a long, b long, is_stray boolean"


class PairMatcher(Protocol):
    """A symmetric match predicate over the payloads of a batch of members."""

    def __call__(
        self, query: int, candidates: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        """Return the components that contain a match for `query`. `components` has one label per candidate."""


def spanning_links(
    members: DataFrame,
    test_of: Callable[[pa.Array], PairMatcher],
    block_rows: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (a, b) that connect two nodes if and only if a chain of within-group matches does.

    `members` has the numeric columns `group`, `node` and `centrality`, and a binary or string `payload`, from which
    `test_of` builds the matcher. A block holds about `block_rows` members, or fewer if their payloads are large.
    `members` is read several times, so it should be materialized.

    `regroup` receives the `node`s of groups with many outliers and returns them as members of smaller groups. These
    replace the original groups, so any two matching nodes should share at least one.
    """
    weight = F.greatest(F.octet_length("payload") / _BLOCK_BYTES, F.lit(1 / block_rows))
    members = members.select(
        "group", "node", "centrality", "payload", weight.alias("weight")
    )
    large_groups = materialize_table(
        members.groupBy("group")
        .agg(
            _block_count().alias("blocks"),
            F.max(F.struct("centrality", "node"))["node"].alias("centre"),
        )
        .filter("blocks > 1"),
        "large-groups",
    )
    sized = large_groups.looked_up_by(members, ["group"], "left").fillna({"blocks": 1})
    is_center = F.col("node").eqNullSafe(F.col("centre"))
    block_ids = F.when(is_center, _all_block_ids("blocks")).otherwise(
        F.array(_assigned_block_id("blocks"))
    )
    tiled = sized.withColumns(
        {"is_centre": is_center, "is_asked": F.lit(True)}
    ).withColumn("tile", F.explode(block_ids))
    local_edges = materialize_table(
        _match_within_tiles(tiled, test_of, block_rows),
        "links",
        strays=F.count_if("is_stray"),
    )
    edge_dfs = [local_edges.rows]
    if local_edges.measured["strays"]:
        candidates = large_groups.looked_up_by(members, ["group"])
        outliers = candidates.join(
            local_edges.rows.filter("is_stray").select(
                "group", F.col("a").alias("node")
            ),
            ["group", "node"],
        )
        has_many_outliers = F.col("stray_blocks") > _OUTLIER_BLOCK_THRESHOLD
        block_counts = outliers.groupBy("group").agg(
            _block_count().alias("stray_blocks")
        )
        outlier_groups = materialize_table(
            block_counts, "stray-groups", loose=F.count_if(has_many_outliers)
        )
        outliers, candidates = (
            outlier_groups.looked_up_by(df, ["group"]) for df in (outliers, candidates)
        )
        if regroup and outlier_groups.measured["loose"]:
            edge_dfs.append(
                spanning_links(
                    regroup(
                        candidates.filter(has_many_outliers).select("node").distinct()
                    ),
                    test_of,
                    block_rows,
                )
            )
            outliers, candidates = outliers.filter(
                ~has_many_outliers
            ), candidates.filter(~has_many_outliers)
        edge_dfs.append(
            _match_within_tiles(
                _strays_against_all(outliers, candidates), test_of, block_rows
            )
        )
    return union_all(df.filter("a <> b").select("a", "b") for df in edge_dfs)


def _strays_against_all(strays: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate rows into tiles, one per (outlier block, member block) pair in each group."""

    def assign_tiles(
        df: DataFrame, is_query: bool, outlier_blocks: Column, blocks: Column
    ) -> DataFrame:
        exploded = df.withColumn("stray_block", F.explode(outlier_blocks)).withColumn(
            "block", F.explode(blocks)
        )
        tile_id = F.col("stray_block") * F.col("blocks") + F.col("block")
        return exploded.withColumns(
            {"tile": tile_id, "is_asked": F.lit(is_query), "is_centre": F.lit(False)}
        )

    queries = assign_tiles(
        strays,
        True,
        F.array(_assigned_block_id("stray_blocks")),
        _all_block_ids("blocks"),
    )
    candidates = assign_tiles(
        members,
        False,
        _all_block_ids("stray_blocks"),
        F.array(_assigned_block_id("blocks")),
    )
    return queries.unionByName(candidates)


def _match_within_tiles(
    members: DataFrame, test_of: Callable[[pa.Array], PairMatcher], block_rows: int
) -> DataFrame:
    """Compare each tile's query rows with later rows, and link each node to the minimum node in its component."""

    def find_edges(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        matcher = test_of(batch["payload"])
        is_query, is_center = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_asked", "is_centre")
        )
        labels = np.arange(len(batch))
        is_outlier = np.zeros(len(batch), bool)
        for start, end in pairwise(bounds.tolist()):
            tile_labels = labels[start:end]
            num_queries = int(is_query[start:end].sum())
            for query in range(min(num_queries, len(tile_labels) - 1)):
                first_candidate = (
                    query + 1 if num_queries == len(tile_labels) else num_queries
                )
                candidates = first_candidate + np.flatnonzero(
                    tile_labels[first_candidate:] != tile_labels[query]
                )
                if len(candidates) and len(
                    matched := matcher(
                        start + query, start + candidates, tile_labels[candidates]
                    )
                ):
                    merge_mask = np.zeros(len(tile_labels), bool)
                    merge_mask[matched - start] = merge_mask[
                        tile_labels[query] - start
                    ] = True
                    tile_labels[merge_mask[tile_labels - start]] = (
                        start + merge_mask.argmax()
                    )
            is_outlier[start:end] = is_center[start] and tile_labels != start
        nodes = batch["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, labels, nodes)
        roots = min_nodes[labels]
        selected = np.flatnonzero(is_outlier | (roots != nodes))
        yield {
            "group": batch["group"].take(selected),
            "a": nodes[selected],
            "b": roots[selected],
            "is_stray": is_outlier[selected],
        }

    order = [
        F.desc("is_centre"),
        F.desc("is_asked"),
        F.desc("centrality"),
        F.col("node"),
    ]
    projected = members.select(
        "group", "tile", "node", "centrality", "payload", "is_centre", "is_asked"
    )
    return map_groups(
        projected,
        ["group", "tile"],
        order,
        find_edges,
        _EDGE_SCHEMA,
        slice_rows=2 * block_rows,
    )


def _block_count() -> Column:
    return F.least(F.ceil(F.sum("weight")), F.count("*"))


def _assigned_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
