"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.reports.customers import rfm_metrics
from smeltery.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


@dataclass(frozen=True)
class Segment:
    """A segment's size and its centroid in the original RFM units."""

    number: int
    size: int
    recency_days: float
    frequency: float
    monetary: float


def segment_customers(
    orders: DataFrame, as_of_date: date, segment_count: int = 5, seed: int = 0
) -> tuple[DataFrame, list[Segment]]:
    """Return each paying customer's RFM metrics with a k-means `segment`, and a summary of each segment.

    The metrics are log-transformed and standardised, so a few very large accounts don't dominate
    the clustering.
    """
    log_features = [F.log1p(column) for column in _RFM_COLUMNS]
    rfm_df, metrics = materialize_with_metrics(
        rfm_metrics(orders.filter("total_amount > 0"), as_of_date),
        "habits",
        means=F.array(*map(F.avg, log_features)),
        spreads=F.array(*map(F.stddev_pop, log_features)),
    )
    if not metrics["rows"]:
        return rfm_df.withColumn("segment", F.lit(0)), []

    means = metrics["means"]
    stddevs = metrics["spreads"]
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segment_count, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    segments = [
        Segment(cluster_id, size, *np.expm1(centroid * stddevs + means).tolist())
        for cluster_id, (centroid, size) in enumerate(
            zip(model.clusterCenters(), model.summary.clusterSizes)
        )
    ]
    for segment in segments:
        log.info("%s", segment)
    return model.transform(features_df).drop("features"), segments
