"""Evaluate the models on held-out data and check them for data leakage."""

import logging
import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from smeltery.learning.anomalies import anomaly_scores
from smeltery.learning.categories import predict_categories
from smeltery.learning.demand import demand_forecast
from smeltery.learning.logistic import EvaluationMetrics, quality
from smeltery.learning.loss_risk import LossRiskModel
from smeltery.learning.recommendations import hit_rate, recommend
from smeltery.learning.repeat_purchase import (
    score_repeat_purchase,
    train_repeat_purchase,
)
from smeltery.learning.segments import segment_customers
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.queries import models
from smeltery.queries.export import EXPORT_RUN, open_source, read_source_tables
from smeltery.shop import CATEGORIES, SCHEMAS
from tests.support import create_dataframe, plan_of, rows, connect_duckdb

CUTOFF = datetime(2025, 12, 1)


def compute_roc_auc(probabilities, labels) -> float:
    positives = labels.sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("export", ["odd_export", "empty_export"])
@pytest.mark.parametrize(
    ("query", "holds", "size_sql"),
    [
        (
            models.customer_segments,
            "segment BETWEEN 0 AND 4",
            "count(DISTINCT customer_id) FROM src_orders"
            " WHERE status = 'completed' AND total_amount > 0 AND order_date < '2026-02-01'",
        ),
        (
            models.order_loss_risk,
            "loss_probability BETWEEN 0 AND 1",
            "count(*) FROM src_orders"
            " WHERE status IN ('completed', 'cancelled', 'refunded') AND order_date >= '2025-12-01'",
        ),
        (
            models.customer_repeat_purchase,
            "repeat_probability BETWEEN 0 AND 1",
            "count(DISTINCT customer_id) FROM src_orders WHERE order_date < '2025-11-01'",
        ),
        (models.category_demand_forecast, "forecast_orders BETWEEN 0 AND 1000", "140"),
        (
            models.product_category_from_name,
            f"predicted_category IN {CATEGORIES}",
            "count(*) FROM src_products",
        ),
        (
            models.order_anomaly_scores,
            "anomaly_score BETWEEN 0 AND 1e9",
            "count(*) FROM src_orders",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_every_row_gets_a_valid_prediction(
    spark, request, export, query, holds, size_sql
):
    export_dir = request.getfixturevalue(export)
    (expected_count,) = (
        connect_duckdb(export_dir).execute(f"SELECT {size_sql}").fetchone()
    )
    assert rows(query(spark, export_dir).selectExpr(holds)) == rows(
        [(True,)] * expected_count
    )


def test_auc_counts_ties_as_half(spark):
    scored = create_dataframe(
        spark,
        "chance double, label boolean",
        [(0.25, False), (0.5, False), (0.5, True), (0.75, True)],
    )
    assert quality(scored, "chance", "label") == EvaluationMetrics(4, 0.875, 0.5, 0.5)
    assert quality(scored.where("label"), "chance", "label").auc is None


class TestSegments:
    def test_clusters_are_compact_and_sizes_are_reported(self, spark, large_export):
        result, segments = segment_customers(
            open_source(spark, large_export)("orders"), EXPORT_RUN.day
        )
        customers = result.toPandas()
        log_features = np.log1p(
            customers[["recency_days", "frequency", "monetary"]].astype(float)
        )
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = points.groupby(customers.segment).mean().to_numpy()
        distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
        assert (
            distances[customers.index, customers.segment].sum()
            <= 0.35 * (points**2).to_numpy().sum()
        )
        assert [segment.size for segment in segments] == customers.groupby(
            "segment"
        ).size().tolist()
        assert len(segments) == 5

    def test_identical_customers_share_a_segment(self, spark):
        orders = [(n, n, 1, 1, Decimal(9), "completed", CUTOFF) for n in range(3)]
        result, (segment,) = segment_customers(
            create_dataframe(spark, SCHEMAS["orders"], orders), EXPORT_RUN.day
        )
        assert rows(result.select("segment")) == rows([(0,)] * 3)
        assert (
            segment.recency_days,
            segment.frequency,
            segment.monetary,
        ) == pytest.approx((62, 1, 9))


class TestLossRisk:
    def test_predicts_losses_on_held_out_orders(self, spark, large_export, caplog):
        with caplog.at_level(logging.INFO, "smeltery"):
            scored = models.order_loss_risk(spark, large_export).toPandas()
        assert compute_roc_auc(scored.loss_probability, scored.lost) >= 0.68
        assert scored.loss_probability.mean() == pytest.approx(
            scored.lost.mean(), abs=0.05
        )
        assert f"rows={len(scored)}, auc=" in caplog.text

    def test_orders_after_cutoff_do_not_leak_into_saved_model(
        self, spark, tmp_path, small_export
    ):
        orders, *dimensions = read_source_tables(
            spark, small_export, "orders", "customers", "products"
        )
        full_data_model = LossRiskModel.train(
            orders, *dimensions, CUTOFF, str(tmp_path / "all")
        )
        LossRiskModel.train(
            orders.where("order_date < '2025-12-01'"),
            *dimensions,
            CUTOFF,
            str(tmp_path / "past"),
        )
        probabilities = [
            dict(
                model.score(orders.drop("status"), *dimensions)
                .select("order_id", "loss_probability")
                .collect()
            )
            for model in (
                full_data_model,
                LossRiskModel.load(spark, str(tmp_path / "past")),
            )
        ]
        assert probabilities[0] == pytest.approx(probabilities[1])


class TestRepeatPurchase:
    def test_predicts_returning_customers(self, spark, large_export):
        scored = models.customer_repeat_purchase(spark, large_export).toPandas()
        assert compute_roc_auc(scored.repeat_probability, scored.bought_again) >= 0.75

    def test_orders_after_cutoff_do_not_leak_into_saved_model(
        self, spark, tmp_path, small_export
    ):
        orders = open_source(spark, small_export)("orders")
        probabilities = []
        for name, input_orders in (
            ("all", orders),
            ("past", orders.where("order_date < '2025-12-01'")),
        ):
            train_repeat_purchase(input_orders, CUTOFF, str(tmp_path / name))
            scored = score_repeat_purchase(
                input_orders, CUTOFF, LogisticRegressionModel.load(str(tmp_path / name))
            )
            probabilities.append(
                dict(scored.select("customer_id", "repeat_probability").collect())
            )
        assert probabilities[0] == pytest.approx(probabilities[1])


class TestRecommendations:
    OWNED_SQL = """
        WITH owned AS (
            SELECT DISTINCT customer_id, product_id FROM src_orders JOIN src_products USING (product_id)
            WHERE customer_id IS NOT NULL AND order_date < '2025-12-01'),
        candidates AS (
            FROM (SELECT DISTINCT customer_id FROM owned)
            CROSS JOIN (SELECT product_id, count(*) AS buyers FROM owned GROUP BY product_id)
            ANTI JOIN owned USING (customer_id, product_id))"""

    def test_hit_rate_beats_popularity_baseline(self, spark, large_export):
        recommendations = models.product_recommendations(spark, large_export)
        hits_sql = "SELECT count(DISTINCT customer_id) FROM {} JOIN src_orders USING (customer_id, product_id)"
        hits_sql += " WHERE order_date >= '2025-12-01'"
        sql = f"""{self.OWNED_SQL},
            popular AS (FROM candidates
                        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10)
            SELECT ({hits_sql.format("offers")}), ({hits_sql.format("popular")}), count(DISTINCT customer_id) FROM offers"""
        model_hits, baseline_hits, customer_count = (
            connect_duckdb(large_export, offers=recommendations).execute(sql).fetchone()
        )
        assert model_hits > 1.1 * baseline_hits
        assert hit_rate(
            recommendations, open_source(spark, large_export)("orders"), CUTOFF
        ) == pytest.approx(model_hits / customer_count)

    @pytest.mark.usefixtures("no_broadcast")
    @pytest.mark.parametrize("export", ["odd_export", "empty_export"])
    def test_each_customer_gets_ten_unpurchased_products_or_all_remaining(
        self, spark, request, export, monkeypatch
    ):
        monkeypatch.setattr("smeltery.learning.recommendations._PLACES_PER_ROW", 7)
        export_dir = request.getfixturevalue(export)
        sql = f"""{self.OWNED_SQL}
            SELECT customer_id FROM candidates FULL JOIN offers USING (customer_id, product_id) GROUP BY customer_id
            HAVING (count(buyers) = count(*)
                    AND list(position ORDER BY score DESC, product_id) FILTER (isfinite(score))
                        = range(1, least(count(*), 10) + 1)) IS NOT TRUE"""
        assert (
            connect_duckdb(
                export_dir, offers=models.product_recommendations(spark, export_dir)
            )
            .execute(sql)
            .fetchall()
            == []
        )

    def test_recommendations_match_brute_force_ranking(self, spark):
        rng = random.Random(0)
        baskets = [
            [0, *rng.sample(range(1, 60), rng.choice([1, 2, 3, 30]))]
            for _ in range(150)
        ]
        buyer_counts = Counter(product for basket in baskets for product in basket)
        pair_counts = Counter(
            pair
            for basket in baskets
            for transition in pairwise(basket)
            for pair in (transition, transition[::-1])
        )
        neighbour_counts = Counter(purchased for purchased, _ in pair_counts.elements())

        def get_top_products(basket: list[int]) -> list[int]:
            def score(product: int) -> float:
                affinity = max(
                    pair_counts[purchased, product] / (neighbour_counts[purchased] + 10)
                    for purchased in basket
                )
                return buyer_counts[product] / buyer_counts.total() + 0.3 * affinity

            return sorted(
                buyer_counts.keys() - basket,
                key=lambda product: (-score(product), product),
            )[:3]

        purchased = [
            (customer, product)
            for customer, basket in enumerate(baskets)
            for product in basket
        ]
        orders = [
            (n, *pair, 1, None, None, datetime(2025, 6, 1))
            for n, pair in enumerate(purchased)
        ]
        recommendations = recommend(
            create_dataframe(spark, SCHEMAS["orders"], orders),
            spark.range(60).toDF("product_id"),
            CUTOFF,
            3,
        )
        expected = [
            (n, *ranked_product)
            for n, basket in enumerate(baskets)
            for ranked_product in enumerate(get_top_products(basket), 1)
        ]
        assert rows(recommendations.drop("score")) == rows(expected)

    @pytest.mark.usefixtures("no_broadcast")
    def test_partition_count_scales_with_candidates_without_changing_results(
        self, spark, monkeypatch
    ):
        rng = random.Random(0)
        baskets = [rng.sample(range(40), rng.choice([1, 3, 20])) for _ in range(50)]
        purchased = [
            (customer, product)
            for customer, basket in enumerate(baskets)
            for product in basket
        ]
        orders = [
            (n, *pair, 1, None, None, datetime(2025, 6, 1))
            for n, pair in enumerate(purchased)
        ]
        tables = create_dataframe(spark, SCHEMAS["orders"], orders), spark.range(
            40
        ).toDF("product_id")
        expected = rows(recommend(*tables, CUTOFF))
        # These strings must match the module's constants; the page size is now named `_PLACES_PER_PAGE`.
        for name, value in {
            "_CANDIDATES_PER_TASK": 200,
            "_PLACES_PER_PAGE": 3,
            "_SHALLOW": 12,
        }.items():
            monkeypatch.setattr(f"smeltery.learning.recommendations.{name}", value)
        recommendations = recommend(*tables, CUTOFF)
        first_shuffle = (
            plan_of(recommendations).partition("Union")[0].rpartition("Exchange")[2]
        )
        assert "Aggregate" not in first_shuffle
        assert int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", first_shuffle)[1]
        ) > 2 * get_shuffle_partitions(spark)
        assert rows(recommendations) == expected

    def test_co_purchased_product_outranks_best_seller(self, spark):
        purchased = [
            (customer, product) for customer in range(5) for product in (1, 2)
        ] + [(99, 1)]
        purchased += [(customer, 3) for customer in range(10, 16)]
        orders = [
            (n, *pair, 1, None, None, datetime(2025, 6, 1))
            for n, pair in enumerate(purchased)
        ]
        orders += [(100, 99, 2, 1, None, None, CUTOFF)]
        products = create_dataframe(
            spark, "product_id bigint", [(1,), (2,), (3,), (4,)]
        )
        recommendations = recommend(
            create_dataframe(spark, SCHEMAS["orders"], orders), products, CUTOFF
        )
        assert rows(
            recommendations.where("customer_id = 99").select("position", "product_id")
        ) == rows([(1, 2), (2, 3)])


class TestDemand:
    def test_forecast_beats_trailing_mean_baseline(self, spark, large_export):
        sql = """
            SELECT sum(abs(actual_orders - forecast_orders)), sum(abs(actual_orders - mean)),
                   sum(actual_orders) = sum(later) / 28
            FROM forecast JOIN (
                SELECT category, count_if(order_date::DATE BETWEEN '2025-12-07' AND '2026-01-03') / 28 AS mean,
                       count_if(order_date::DATE BETWEEN '2026-01-04' AND '2026-01-31') AS later
                FROM src_orders JOIN src_products USING (product_id) GROUP BY category) USING (category)"""
        forecast = models.category_demand_forecast(spark, large_export)
        forecast_error, baseline_error, counts_match = (
            connect_duckdb(large_export, forecast=forecast).execute(sql).fetchone()
        )
        assert counts_match and forecast_error < 0.8 * baseline_error

    def test_trend_ignores_spike_and_orders_after_cutoff(self, spark):
        forecast_start = datetime(2026, 1, 4)
        weekly_counts = {week: 1000 + 10 * week for week in range(-10, 0)} | {
            -1: 3000,
            0: 5,
        }
        order_dates = [
            forecast_start + timedelta(weeks=week)
            for week, count in weekly_counts.items()
            for _ in range(count)
        ]
        orders = create_dataframe(
            spark,
            SCHEMAS["orders"],
            [(n, 1, 1, 1, None, None, day) for n, day in enumerate(order_dates)],
        )
        products = create_dataframe(
            spark, "product_id bigint, category string", [(1, "Books")]
        )
        books = demand_forecast(orders, products, forecast_start.date()).where(
            "category = 'Books'"
        )
        forecast = dict(books.select("order_day", "forecast_orders").collect())
        assert [forecast[date(2026, 1, day)] for day in (4, 5, 11)] == pytest.approx(
            [1000, 0, 1010], abs=1
        )

    def test_forecast_uses_older_orders_and_is_robust_to_outlier_date(self, spark):
        forecast_start = datetime(2026, 1, 4)
        products = create_dataframe(
            spark, "product_id bigint, category string", [(1, "Books")]
        )

        def forecast_weekly_total(order_dates: list[datetime]) -> float:
            orders = create_dataframe(
                spark,
                SCHEMAS["orders"],
                [(n, 1, 1, 1, None, None, day) for n, day in enumerate(order_dates)],
            )
            return (
                demand_forecast(orders, products, forecast_start.date(), days=7)
                .agg(F.sum("forecast_orders"))
                .first()[0]
            )

        recent_dates = [
            forecast_start - timedelta(weeks=week) for week in range(1, 27)
        ] * 100
        older_dates = [
            forecast_start - timedelta(weeks=week) for week in range(27, 90)
        ] * 40
        assert forecast_weekly_total(recent_dates) == pytest.approx(100)
        assert forecast_weekly_total(recent_dates + older_dates) > 105
        assert forecast_weekly_total(
            recent_dates + [datetime(1970, 1, 1)] * 30
        ) == pytest.approx(100, abs=1)


class TestCategories:
    def test_most_labelled_products_are_classified_correctly(self, spark, large_export):
        labelled = (
            models.product_category_from_name(spark, large_export)
            .where("labelled")
            .toPandas()
        )
        assert (labelled.category == labelled.predicted_category).mean() >= 0.75

    def test_prediction_is_case_insensitive_and_excludes_own_label(self, spark):
        examples = [("Long Novel", "Books")] * 4 + [("Soft Pillow", "Home")] * 3
        examples += [
            ("One Of Its Very Own Kind", "Sports"),
            ("SOFT\tPILLOW", "home"),
            (None, None),
        ]
        products = create_dataframe(
            spark,
            SCHEMAS["products"],
            [(n, *pair, None) for n, pair in enumerate(examples)],
        )
        predicted = (
            predict_categories(products).where("product_id >= 7").drop("category")
        )
        assert rows(predicted) == rows(
            [(7, True, "Books"), (8, False, "Home"), (9, False, "Books")]
        )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_order(order_id, customer_id, product_id, quantity, factor=1):
        return (
            order_id,
            customer_id,
            product_id,
            quantity,
            Decimal(10**product_id * quantity * factor),
            None,
            None,
        )

    # Customers with odd ids buy the cheap product, and those with even ids buy the expensive one.
    normal_orders = [
        make_order(n, n % 10, 1 if n % 2 else 3, 1 + n % 3) for n in range(3000)
    ]
    anomalous_orders = [
        make_order(-1, 2, 1, 2, factor=100),
        make_order(-2, 2, 1, 200),
        make_order(-3, 1, 3, 2),
        make_order(-4, 77, 1, 2),
    ]
    orders = create_dataframe(
        spark, SCHEMAS["orders"], normal_orders + anomalous_orders
    )
    products = create_dataframe(
        spark,
        "product_id bigint, price decimal(12,2)",
        [(1, Decimal(10)), (3, Decimal(1000))],
    )
    scored = anomaly_scores(orders, spark.range(10).toDF("customer_id"), products)
    top_anomalies = scored.orderBy(F.desc("anomaly_score")).take(4)
    expected_reasons = {
        -1: "price",
        -2: "quantity",
        -3: "spend",
        -4: "unknown_customer",
    }
    assert {row.order_id: row.main_reason for row in top_anomalies} == expected_reasons
    assert all(math.isfinite(row.anomaly_score) for row in top_anomalies)
