"""Find groups of near-duplicate documents with MinHash LSH.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that share an LSH band are candidates. Those with sufficiently similar b-bit signatures are
   connected into clusters. When boilerplate puts many dissimilar texts in one bucket, they are regrouped
   by their rarest MinHash values instead.
3. Only the texts of clustered nodes are shuffled. Within each cluster, edges are verified against the full
   shingle sets, and the connected components of the verified edges are the groups.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import KEY, KEY_SCHEMA, key_columns, select_keyed_docs
from smeltery.llm.linking import spanning_links
from smeltery.llm.minhash import (
    SignatureMatcher,
    MinHashSettings,
    ExactJaccardMatcher,
    compute_sketches,
    compute_full_minhashes,
)
from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.llm.tasks import map_slices
from smeltery.operators.graphs import connected_components
from smeltery.operators.joins import join_dimension
from smeltery.operators.latest import latest_by_key


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_rows: int = 256,
) -> DataFrame:
    """Group `docs` (doc_id, text) that are near-duplicates, directly or transitively.

    For each row, returns `KEY`, doc_id, `n_shingles`, `component_id` (the group's minimum doc_id) and `kept`, which
    marks the group's first document by `KEY`. Words are split on ASCII whitespace, with A-Z lowercased, and a text
    shorter than a shingle is one shingle. `block_rows` limits a task's share of a group, not the result.

    Text that is null or has no words matches nothing. Long texts are not truncated, and the threshold is inclusive.
    Null IDs sort last, and rows with the same ID and text get the same result. Empty input gives empty output, and
    other columns are ignored.
    """
    schema = f"{KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
    sketched = map_slices(
        select_keyed_docs(docs),
        lambda batch: compute_sketches(batch["text"], settings),
        schema,
    )
    sketches = materialize_table(
        sketched.withColumn("node", F.monotonically_increasing_id()), "sketches"
    ).rows

    doc_key = F.struct(*KEY, "doc_id")
    first_doc = F.min(F.struct(doc_key.alias("first"), "node")).alias("set")
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    nodes = materialize_table(shingle_sets.select("digest", "set.*", "copies"), "sets")
    distinct_sketches = sketches.join(
        nodes.for_join().select("node"), "node", "left_semi"
    )
    clustered = _find_candidate_clusters(docs, distinct_sketches, settings, block_rows)
    components = _find_verified_components(docs, clustered, settings, block_rows)

    labeled = nodes.rows.join(components, "node", "left").filter(
        "copies > 1 OR label IS NOT NULL"
    )
    grouped = materialize_table(
        labeled.select("digest", "first", F.coalesce("label", "node").alias("label")),
        "grouped",
    )
    canonical_docs = materialize_table(
        grouped.rows.groupBy("label").agg(F.min("first").alias("leader")), "leaders"
    )
    labeled_docs = grouped.looked_up_by(
        sketches.select(*KEY, "doc_id", "n_shingles", "digest"), ["digest"], "left"
    )
    canonical_key = F.coalesce("leader", doc_key)
    return canonical_docs.looked_up_by(labeled_docs, ["label"], "left").select(
        *KEY,
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns.

    If a group's first document appears in several rows, keep the one with the highest row hash.
    """
    by_key = near_duplicate_groups(docs, settings).groupBy(*KEY)
    key_stats = by_key.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = materialize_table(
        key_stats.filter("NOT kept OR rows > 1"),
        "duplicates",
        repeated=F.count_if("kept"),
    )
    flagged = docs.select(*key_columns(), F.struct("*").alias("row")).join(
        duplicates.for_join(), KEY, "left"
    )
    deduplicated = flagged.filter("kept IS NULL").select("row")
    if duplicates.measured["repeated"]:
        canonical_rows = (
            flagged.filter("kept")
            .groupBy(*KEY)
            .agg(F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return deduplicated.select("row.*")


def _find_candidate_clusters(
    docs: DataFrame, nodes: DataFrame, settings: MinHashSettings, block_rows: int
) -> MaterializedTable:
    """Return the nodes that have a likely near-duplicate, with their cluster as `group` and their `centrality`.

    Centrality is the sum of a node's LSH bucket sizes. It is highest for the original of many near-duplicates.
    """
    banded = nodes.select("node", F.explode("bands").alias("group"))
    shared_buckets = materialize_table(
        banded.groupBy("group").count().filter("count > 1"), "buckets"
    ).rows
    by_node = join_dimension(banded, shared_buckets, ["group"]).groupBy("node")
    node_buckets = by_node.agg(
        F.collect_list("group").alias("groups"), F.sum("count").alias("centrality")
    )
    candidates = materialize_table(
        node_buckets.join(nodes.select(*KEY, "node", "signature"), "node"), "candidates"
    ).rows
    members = candidates.withColumns(
        {"group": F.explode("groups"), "payload": F.col("signature")}
    )

    def regroup(node_ids: DataFrame) -> DataFrame:
        return _group_by_rarest_minhashes(
            docs, candidates.join(node_ids, "node"), settings
        )

    clusters = connected_components(
        spanning_links(
            members, partial(SignatureMatcher, settings), block_rows, regroup
        )
    )
    return materialize_table(
        clusters.toDF("node", "group").join(candidates.drop("groups"), "node"),
        "clustered",
    )


def _group_by_rarest_minhashes(
    docs: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Apply prefix filtering: assign each node to one group for each of its rarest MinHash values.

    Two nodes with k values in common still share a group if each drops its k - 1 most frequent (boilerplate) values.
    """
    candidates = materialize_table(
        nodes.select(*KEY, "node", "centrality", F.col("signature").alias("payload")),
        "crowd",
    )
    texts = (
        select_keyed_docs(docs).join(candidates.for_join(), KEY).select("node", "text")
    )
    schema = "node long, minima array<long>"
    hashed = map_slices(
        texts,
        lambda batch: {"minima": compute_full_minhashes(batch["text"], settings)},
        schema,
    )
    minhashes = materialize_table(
        latest_by_key(hashed, ["node"], []), "minima"
    ).rows.select("node", F.explode("minima").alias("group"))
    shared = materialize_table(
        minhashes.groupBy("group").count().filter("count > 1"), "shared-minima"
    ).rows
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "group")))[
        "group"
    ].alias("minima")
    min_overlap = max(math.ceil(settings.least_estimate * settings.permutations), 1)
    ranked = (
        join_dimension(minhashes, shared, ["group"])
        .groupBy("node")
        .agg(by_frequency)
        .filter(F.size("minima") >= min_overlap)
    )
    prefixes = ranked.select(
        "node", F.slice("minima", 1, F.size("minima") - min_overlap + 1).alias("groups")
    )
    return materialize_table(
        prefixes.join(candidates.rows, "node"), "regrouped"
    ).rows.withColumn("group", F.explode("groups"))


def _find_verified_components(
    docs: DataFrame,
    clustered: MaterializedTable,
    settings: MinHashSettings,
    block_rows: int,
) -> DataFrame:
    """Return (node, label) for each node with a match verified by exact Jaccard similarity."""
    payload = F.concat("signature", F.col("text").cast("binary")).alias("payload")
    texts = (
        select_keyed_docs(docs)
        .join(clustered.for_join(), KEY)
        .select("group", "node", "centrality", payload)
    )
    members = materialize_table(latest_by_key(texts, ["node"], []), "members").rows
    return connected_components(
        spanning_links(members, partial(ExactJaccardMatcher, settings), block_rows)
    )
