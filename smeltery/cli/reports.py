"""Command that publishes audits, reports and model outputs as Gold tables."""

import logging
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.cli.options import Commands, add_now_option, get_layers
from smeltery.concurrency import map_concurrently
from smeltery.history.deletions import deleted_ids
from smeltery.history.orders import (
    late_orders,
    join_prices_as_of,
    revenue_restatements,
    status_transitions,
)
from smeltery.history.states import build_change_feed, build_scd2_history
from smeltery.learning.anomalies import anomaly_scores
from smeltery.learning.categories import predict_categories
from smeltery.learning.demand import demand_forecast
from smeltery.learning.loss_risk import LossRiskModel
from smeltery.learning.recommendations import recommend
from smeltery.learning.repeat_purchase import (
    score_repeat_purchase,
    train_repeat_purchase,
)
from smeltery.learning.segments import segment_customers
from smeltery.operators.unions import union_with_label
from smeltery.plans.bronze import bronze_source
from smeltery.plans.daily import LayerPaths
from smeltery.plans.gold import open_gold_table
from smeltery.plans.silver import silver_source
from smeltery.quality import labels, landings
from smeltery.quality.orders import find_amount_mismatches, find_duplicate_orders
from smeltery.quality.reconciliation import find_missing_references
from smeltery.reports import customers, estimates, products, revenue
from smeltery.reports.identity import identity_clusters
from smeltery.shop import PRIMARY_KEYS, PENDING
from smeltery.sources.storage import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ReportContext:
    """Inputs and table readers shared by the report builders."""

    spark: SparkSession
    layers: LayerPaths
    now: datetime

    def current(self, *names: str) -> list[DataFrame]:
        return list(map(silver_source(self.spark, self.layers.silver), names))

    def landed(self, name: str) -> DataFrame:
        return bronze_source(self.spark, self.layers.bronze)(name)

    def each_landed(self, audit: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        return union_with_label(
            {name: audit(self.landed(name), key) for name, key in PRIMARY_KEYS.items()},
            "table_name",
        )

    def new_model_path(self, name: str) -> str:
        return Location(self.spark, f"{self.layers.gold}/models").new_folder(name).uri


def _build_rank_movement(shop: _ReportContext) -> DataFrame:
    """Compare customer ranks between the oldest retained version of `top_customers` and the latest."""
    ranking_table = open_gold_table(shop.spark, shop.layers.gold, "top_customers")
    latest_df = ranking_table.read()
    return customers.rank_movement(
        ranking_table.read(ranking_table.history()[0].number), latest_df
    )


def _build_loss_risk(shop: _ReportContext) -> DataFrame:
    """Score pending orders with a loss risk model trained on the outcomes of the other orders."""
    orders, *dimensions = shop.current("orders", "customers", "products")
    model = LossRiskModel.train(
        orders, *dimensions, shop.now, shop.new_model_path("loss_risk")
    )
    return model.score(orders.filter(F.col("status") == PENDING), *dimensions).select(
        "order_id", "loss_probability"
    )


def _build_repeat_purchase(shop: _ReportContext) -> DataFrame:
    (orders,) = shop.current("orders")
    model = train_repeat_purchase(
        orders, shop.now, shop.new_model_path("repeat_purchase")
    )
    return score_repeat_purchase(orders, shop.now, model).drop("bought_again")


REPORTS: dict[str, Callable[[_ReportContext], DataFrame]] = {
    # Bronze audits
    "batch_audit": lambda shop: shop.each_landed(landings.batch_audit),
    "run_completeness": lambda shop: landings.run_completeness(
        {name: shop.landed(name) for name in PRIMARY_KEYS}
    ),
    "column_profile": lambda shop: shop.each_landed(
        lambda bronze_df, _: landings.column_profile(bronze_df)
    ),
    "tie_conflicts": lambda shop: shop.each_landed(landings.tie_conflicts),
    "ids_seen_by_day": lambda shop: shop.each_landed(estimates.ids_seen_by_day),
    "hot_keys": lambda shop: estimates.frequent_values(
        shop.landed("orders"), ["customer_id", "product_id"]
    ),
    # Change history
    "deleted_ids": lambda shop: shop.each_landed(deleted_ids),
    "order_changes": lambda shop: build_change_feed(shop.landed("orders"), "order_id"),
    "customer_versions": lambda shop: build_scd2_history(
        shop.landed("customers"), "customer_id"
    ),
    "status_transitions": lambda shop: status_transitions(shop.landed("orders")),
    "late_orders": lambda shop: late_orders(shop.landed("orders")),
    "revenue_restatements": lambda shop: revenue_restatements(shop.landed("orders")),
    "priced_orders": lambda shop: join_prices_as_of(
        *shop.current("orders"), shop.landed("products")
    ),
    "rank_movement": _build_rank_movement,
    # Silver data quality checks
    "missing_references": lambda shop: find_missing_references(
        *shop.current("orders", "customers", "products")
    ),
    "amount_mismatches": lambda shop: find_amount_mismatches(
        *shop.current("orders"), shop.landed("products")
    ),
    "resent_orders": lambda shop: find_duplicate_orders(*shop.current("orders")),
    "label_spellings": lambda shop: labels.all_spellings(
        silver_source(shop.spark, shop.layers.silver)
    ),
    "identity_clusters": lambda shop: identity_clusters(shop.landed("customers")),
    # Revenue, customers and products
    "conformed_revenue": lambda shop: revenue.standardized_revenue(
        *shop.current("orders", "products")
    ),
    "monthly_revenue": lambda shop: revenue.monthly_revenue(
        *shop.current("orders", "products")
    ),
    "trailing_revenue": lambda shop: revenue.trailing_revenue(*shop.current("orders")),
    "sales_cube": lambda shop: revenue.sales_cube(
        *shop.current("orders", "customers", "products")
    ),
    "distinct_buyers": lambda shop: estimates.distinct_buyers(
        *shop.current("orders", "products")
    ),
    "order_value_quantiles": lambda shop: estimates.order_value_quantiles(
        *shop.current("orders", "products")
    ),
    "country_leaders": lambda shop: customers.top_customers_by_country(
        *shop.current("orders", "customers")
    ),
    "spend_concentration": lambda shop: customers.spend_concentration(
        *shop.current("orders", "customers")
    ),
    "spend_percentiles": lambda shop: estimates.spend_percentiles(
        *shop.current("orders", "customers")
    ),
    "cohort_retention": lambda shop: customers.cohort_retention(
        *shop.current("orders")
    ),
    "rfm_scores": lambda shop: customers.rfm_scores(
        *shop.current("orders"), shop.now.date()
    ),
    "category_leaders": lambda shop: products.top_products_by_category(
        *shop.current("orders", "products")
    ),
    "next_purchases": lambda shop: products.next_purchases(*shop.current("orders")),
    "flow_rank": lambda shop: products.product_pagerank(*shop.current("orders")),
    # Models
    "segments": lambda shop: segment_customers(
        *shop.current("orders"), shop.now.date()
    )[0],
    "loss_risk": _build_loss_risk,
    "repeat_purchase": _build_repeat_purchase,
    "recommendations": lambda shop: recommend(
        *shop.current("orders", "products"), shop.now
    ),
    "demand_forecast": lambda shop: demand_forecast(
        *shop.current("orders", "products"), shop.now.date()
    ),
    "predicted_categories": lambda shop: predict_categories(*shop.current("products")),
    "anomaly_scores": lambda shop: anomaly_scores(
        *shop.current("orders", "customers", "products")
    ),
}


def register(commands: Commands) -> None:
    parser = commands.add("report", _publish_reports)
    parser.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help="any of: %(choices)s"
    )
    add_now_option(parser)


def _publish_reports(spark: SparkSession, options: Namespace) -> None:
    """Build the requested audits, reports or models and publish each as a Gold table of the same name."""
    shop = _ReportContext(spark, get_layers(options), options.now)

    def publish(name: str) -> None:
        version = open_gold_table(spark, shop.layers.gold, name).publish(
            REPORTS[name](shop)
        )
        log.info(
            "published version %d of %s: %d rows", version.number, name, version.rows
        )

    map_concurrently(spark, publish, dict.fromkeys(options.names))
