"""Top-k product recommendations for each customer.

A product's score for a customer is its popularity plus its highest affinity to any product they have bought.
Affinities are association rules between products in a customer's consecutive orders, so
learning them takes one pair per order rather than all pairs within a customer.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.concurrency import run_concurrently
from smeltery.functions.times import timestamp_literal
from smeltery.operators.joins import join_dimension
from smeltery.operators.sequences import with_row_number
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.operators.unions import union_all
from smeltery.reports.products import purchase_transitions
from smeltery.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Pseudo-count added to a product's neighbour count, so that rarely bought products yield low-confidence rules.
_PRIOR_STEPS = 10
_AFFINITY_WEIGHT = 0.3
_PLACES_PER_ROW = 10_000
_PLACES_PER_PAGE = 32
_BYTES_PER_RANK = 40
_CANDIDATES_PER_TASK = 500_000
# Up to this depth, a customer has so few candidates that one task can rank them all.
_SHALLOW = 200


def recommend(
    orders: DataFrame, products: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Return each customer's `top_k` products that they haven't ordered, based on the orders before `cutoff`.

    The result is exact without scoring every customer-product pair. Each product's rules are ranked by score,
    and all products by popularity. For a customer with n purchased products, only the top n + `top_k` entries of
    any ranking can be recommended, so even a best seller's buyers are joined to just a few of its rules.
    """
    history = orders.filter(
        F.col("customer_id").isNotNull()
        & (F.col("order_date") < timestamp_literal(cutoff))
    )
    history = history.select("order_id", "customer_id", "product_id", "order_date")
    history = materialize(
        join_dimension(
            history, products.select("product_id"), ["product_id"], "left_semi"
        ),
        "past",
    )
    spark = orders.sparkSession
    (purchases, popularity), pairs = run_concurrently(
        spark,
        lambda: _get_purchases_and_popularity(history),
        lambda: _count_consecutive_pairs(history),
    )
    depths = materialize(
        purchases.groupBy("customer_id").agg((F.count("*") + top_k).alias("depth")),
        "depths",
    )
    purchases = materialize(join_dimension(purchases, depths, ["customer_id"]), "owned")
    (affinity_candidates, affinity_count), (popularity_candidates, popularity_count) = (
        run_concurrently(
            spark,
            lambda: _get_affinity_candidates(
                purchases, _build_association_rules(pairs, popularity)
            ),
            lambda: _get_popularity_candidates(depths, popularity),
        )
    )
    scores = (
        _repartition_candidates(
            union_all(
                [
                    affinity_candidates,
                    popularity_candidates,
                    purchases.withColumn("owned", F.lit(1)),
                ]
            ),
            affinity_count + popularity_count,
        )
        .groupBy("customer_id", "share", "product_id")
        .agg(F.max("score").alias("score"), F.count("owned").alias("owned"))
        .filter("owned = 0")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        scores.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_k)
        .select("customer_id", "position", "product_id", "score")
    )


def hit_rate(
    recommendations: DataFrame, orders: DataFrame, cutoff: datetime
) -> float | None:
    """Log and return the fraction of customers who ordered one of their recommendations from `cutoff` on."""
    holdout_purchases = (
        orders.filter(F.col("order_date") >= timestamp_literal(cutoff))
        .select("customer_id", "product_id")
        .distinct()
    )
    joined_df = recommendations.join(
        holdout_purchases.withColumn("taken", F.lit(1)),
        ["customer_id", "product_id"],
        "left",
    )
    customer_hits = joined_df.groupBy("customer_id").agg(
        F.zeroifnull(F.max("taken")).alias("hit")
    )
    customer_count, rate = customer_hits.agg(F.count("*"), F.avg("hit")).first()
    log.info("recommendations: hit rate %s among %d customers", rate, customer_count)
    return rate


def _get_purchases_and_popularity(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct customer-product pairs, and each product's share of them as its `popularity`."""
    purchases, metrics = materialize_with_metrics(
        history.select("customer_id", "product_id").distinct(), "owned"
    )
    popularity = purchases.groupBy("product_id").agg(
        (F.count("*") / max(metrics["rows"], 1)).alias("popularity")
    )
    return purchases, materialize(popularity, "popularity")


def _count_consecutive_pairs(history: DataFrame) -> DataFrame:
    """Count how often two products were ordered consecutively, in either order."""
    symmetric_pairs = F.stack(
        F.lit(2), "product_id", "next_product_id", "next_product_id", "product_id"
    )
    pairs = purchase_transitions(history).select(
        symmetric_pairs.alias("bought", "product_id")
    )
    return materialize(pairs.groupBy("bought", "product_id").count(), "pairs")


def _build_association_rules(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the `score` of each rule from antecedent `bought` to consequent `product_id`."""
    neighbour_counts = pairs.groupBy("bought").agg(F.sum("count").alias("neighbours"))
    rules = join_dimension(
        join_dimension(pairs, neighbour_counts, ["bought"]),
        popularity,
        ["product_id"],
        like=pairs,
    )
    confidence = F.col("count") / (F.col("neighbours") + _PRIOR_STEPS)
    score = F.col("popularity") + _AFFINITY_WEIGHT * confidence
    return materialize(
        rules.select("bought", "product_id", score.alias("score")), "rules"
    )


def _get_affinity_candidates(
    purchases: DataFrame, rules: DataFrame
) -> tuple[DataFrame, int]:
    """Look up the top `depth` rules for each product a customer bought. See `_lookup_rank_ranges` for the result."""
    ranking = _rank_products(rules, "bought")
    rank_bounds = ranking.groupBy(F.col("bought").alias("product_id")).agg(
        F.min("place").alias("first"), F.max("place").alias("end")
    )
    rank_ranges = join_dimension(purchases, rank_bounds, ["product_id"])
    return _lookup_rank_ranges(
        rank_ranges.withColumn(
            "last", F.least("end", F.col("first") + F.col("depth") - 1)
        ),
        ranking,
    )


def _get_popularity_candidates(
    depths: DataFrame, popularity: DataFrame
) -> tuple[DataFrame, int]:
    """Look up the `depth` most popular products for each customer. See `_lookup_rank_ranges` for the result."""
    rank_ranges = depths.withColumns({"first": F.lit(1), "last": F.col("depth")})
    return _lookup_rank_ranges(
        rank_ranges, _rank_products(popularity.withColumnRenamed("popularity", "score"))
    )


def _rank_products(scores: DataFrame, *group_columns: str) -> DataFrame:
    """Add a global row number `place`, ordered by `group_columns` and then by descending score."""
    ranked_df = with_row_number(
        scores.withColumn("loss", -F.col("score")),
        [*group_columns, "loss", "product_id"],
        "place",
    )
    return materialize(ranked_df.drop("loss"), "chart")


def _lookup_rank_ranges(
    rank_ranges: DataFrame, ranking: DataFrame
) -> tuple[DataFrame, int]:
    """Return the products and scores ranked `first` to `last` for each customer, and the number of ranks requested.

    The ranking is joined in pages that are exploded afterwards, so the join sorts one row per page, not per rank.
    """
    # Split very large ranges into blocks, so that no single task has to explode a whole range.
    first_rank = F.col("first")
    last_rank = F.col("last")
    block_starts = F.explode(
        F.sequence(first_rank, last_rank, F.lit(_PLACES_PER_ROW))
    ).alias("first")
    blocks = (
        rank_ranges.select("customer_id", "depth", block_starts, last_rank)
        .withColumn("last", F.least(last_rank, first_rank + _PLACES_PER_ROW - 1))
        .repartition(
            get_shuffle_partitions(rank_ranges.sparkSession), "customer_id", "first"
        )
    )
    blocks, block_metrics = materialize_with_metrics(
        blocks, "blocks", places=F.zeroifnull(F.sum(last_rank - first_rank + 1))
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", "product_id", "score"))
    ).alias("entries")
    pages, page_metrics = materialize_with_metrics(
        ranking.groupBy(_page_number("place").alias("page")).agg(sorted_entries),
        "pages",
    )
    requested_pages = blocks.withColumn(
        "page", F.explode(F.sequence(_page_number("first"), _page_number("last")))
    )
    joined_df = join_dimension(
        requested_pages,
        pages,
        ["page"],
        dimension_bytes=page_metrics["rows"] * _PLACES_PER_PAGE * _BYTES_PER_RANK,
    )
    entries = joined_df.select(*blocks.columns, F.inline("entries")).filter(
        F.col("place").between(first_rank, last_rank)
    )
    return (
        entries.select("customer_id", "depth", "product_id", "score"),
        block_metrics["places"],
    )


def _page_number(rank_column: str) -> Column:
    return F.floor((F.col(rank_column) - 1) / _PLACES_PER_PAGE)


def _repartition_candidates(candidates: DataFrame, estimated_count: int) -> DataFrame:
    """Repartition candidates by customer and the salt `share`, scaling the partition count with `estimated_count`.

    Candidates far outnumber the orders and have few duplicates, so map-side aggregation would only waste memory.
    A typical customer is unsalted and pruned to the top k within one task. A large one is salted by product.
    """
    num_partitions = max(
        get_shuffle_partitions(candidates.sparkSession),
        math.ceil(estimated_count / _CANDIDATES_PER_TASK),
    )
    salt = F.when(F.col("depth") > _SHALLOW, F.col("product_id"))
    return (
        candidates.withColumn("share", salt)
        .drop("depth")
        .repartition(num_partitions, "customer_id", "share")
    )
