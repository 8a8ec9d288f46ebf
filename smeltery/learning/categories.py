"""Product category classification from name and price."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import distinct_words
from smeltery.operators.joins import join_dimension
from smeltery.shop import CATEGORIES
from smeltery.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_PRICE_BANDS_PER_DOUBLING = 2
# Pseudo-count that smooths each feature's counts towards the overall category distribution.
_PRIOR_PRODUCTS = 3


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a `predicted_category` for every product, and log the accuracy on the `labelled` ones.

    Uses naive Bayes with the name's words and a price band as features. The model is a table of
    counts, so a labelled product is excluded from its own prediction by subtracting one. This gives
    leave-one-out accuracy, free of label leakage, from a single training pass.
    """
    price_band = F.concat(
        F.lit("price band "), F.floor(F.log2("price") * _PRICE_BANDS_PER_DOUBLING)
    )
    # Every product gets the empty-string feature, which represents the class prior.
    feature_array = F.concat(
        distinct_words("name"), F.array_compact(F.array(F.lit(""), price_band))
    )
    features_df = products.select(
        "product_id", "category", F.explode(feature_array).alias("clue")
    )

    count_aggregates = [
        F.count_if(F.col("category") == category).alias(category)
        for category in CATEGORIES
    ]
    category_counts = products.agg(*count_aggregates).first()
    feature_counts = features_df.groupBy("clue").agg(*count_aggregates)
    is_labelled = F.col("category").isin(*CATEGORIES).eqNullSafe(True)

    def score_category(category: str) -> Column:
        own_count = F.col("category").eqNullSafe(category).cast("int")
        prior = (category_counts[category] - own_count + 1) / (
            sum(category_counts) - is_labelled.cast("int") + len(CATEGORIES)
        )
        lift = (F.col(category) - own_count) / prior + _PRIOR_PRODUCTS
        log_score = F.sum(F.log(F.when(F.col("clue") == "", prior).otherwise(lift)))
        return F.struct(log_score.alias("weight"), F.lit(category).alias("category"))

    predictions = (
        join_dimension(features_df, feature_counts, ["clue"])
        .groupBy("product_id", "category")
        .agg(
            F.greatest(*map(score_category, CATEGORIES))["category"].alias(
                "predicted_category"
            )
        )
        .select(
            "product_id",
            "category",
            is_labelled.alias("labelled"),
            "predicted_category",
        )
    )
    is_correct = F.when(
        F.col("labelled"), F.col("category") == F.col("predicted_category")
    ).cast("double")
    predictions, metrics = materialize_with_metrics(
        predictions,
        "categories",
        labelled=F.count(is_correct),
        accuracy=F.avg(is_correct),
    )
    log.info(
        "category from name: accuracy %(accuracy)s on %(labelled)d labelled products",
        metrics,
    )
    return predictions
