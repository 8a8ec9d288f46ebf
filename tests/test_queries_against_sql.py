"""Compare every query expressible in SQL with its reference SQL, run by DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from smeltery.queries import bronze, daily, gold, history, quality, reports, silver
from tests.support import (
    LARGE_TABLE_CONF,
    NON_UTC_TIME_ZONE_CONF,
    assert_matches_sql,
    settings,
)

CASES = [
    (bronze.bronze_ingest, bronze.SOURCE_WITH_METADATA_SQL),
    (bronze.bronze_append_history, bronze.BATCH_TOTALS_SQL),
    (bronze.bronze_read_days, bronze.DAY_RANGE_SQL),
    (bronze.bronze_ingest_changes, bronze.CHANGED_ORDERS_SQL),
    (silver.silver_refine, silver.CURRENT_SHOP_SQL),
    (silver.silver_refine_incremental, silver.SHOP_AFTER_RUN_SQL),
    (silver.silver_orders_latest, silver.CURRENT_ORDERS_SQL),
    (silver.silver_upsert, silver.CURRENT_ORDERS_SQL),
    (silver.silver_as_of, silver.PAST_ORDERS_SQL),
    (silver.silver_expire_versions, silver.VERSION_SIZES_SQL),
    (silver.silver_version_differences, silver.CUSTOMER_DIFFERENCES_SQL),
    (silver.latest_order_per_customer_product, silver.LAST_ORDER_PER_PAIR_SQL),
    (silver.silver_withdraw_run, silver.ROLLBACK_OUTCOMES_SQL),
    (gold.propagate_source_deletes, gold.MARTS_WITHOUT_DELETED_SQL),
    (gold.gold_order_facts, gold.ORDER_FACTS_SQL),
    (gold.gold_revenue_by_category, gold.CATEGORY_REVENUE_SQL),
    (gold.gold_orders_summary_by_status, gold.STATUS_SUMMARY_SQL),
    (gold.gold_top_customers, gold.CUSTOMER_RANKING_SQL),
    (gold.gold_build_marts, gold.ALL_MARTS_SQL),
    (gold.gold_version_as_of, gold.STATUS_SUMMARY_VERSIONS_SQL),
    (gold.gold_reconciliation, gold.MART_LEDGER_SQL),
    (gold.gold_incremental_refresh, gold.CURRENT_CATEGORY_REVENUE_SQL),
    (gold.gold_backfill_by_day, gold.CATEGORY_REVENUE_BY_DAY_SQL),
    (daily.daily_run, daily.MARTS_AFTER_RUN_SQL),
    (daily.stage_metrics, daily.STAGE_COUNTS_SQL),
    (quality.bronze_batch_audit, quality.BATCH_AUDIT_SQL),
    (quality.bronze_run_completeness, quality.RUN_COMPLETENESS_SQL),
    (quality.bronze_column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.bronze_tie_conflicts, quality.TIE_CONFLICTS_SQL),
    (quality.source_silver_reconcile, quality.SOURCE_DIFFERENCES_SQL),
    (quality.orphan_references, quality.MISSING_REFERENCES_SQL),
    (quality.orders_quarantine, quality.RULE_VIOLATIONS_SQL),
    (quality.order_amount_check, quality.AMOUNT_MISMATCHES_SQL),
    (quality.duplicate_orders, quality.DUPLICATE_ORDERS_SQL),
    (quality.label_spellings, quality.SPELLINGS_SQL),
    (history.order_change_feed, history.CHANGE_FEED_SQL),
    (history.customer_history_versions, history.CUSTOMER_VERSIONS_SQL),
    (history.orders_priced_as_of, history.PRICED_ORDERS_SQL),
    (history.order_status_transitions, history.STATUS_TRANSITIONS_SQL),
    (history.late_landed_orders, history.LATE_ORDERS_SQL),
    (history.customer_rank_movement, history.RANK_MOVEMENT_SQL),
    (history.bronze_deleted_ids, history.DELETED_IDS_SQL),
    (history.monthly_revenue_restatements, history.RESTATEMENTS_SQL),
    (reports.monthly_category_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.conformed_category_revenue, reports.STANDARDIZED_REVENUE_SQL),
    (reports.daily_revenue_trailing, reports.TRAILING_REVENUE_SQL),
    (reports.revenue_cube, reports.SALES_CUBE_SQL),
    (reports.top_customers_per_country, reports.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    (reports.customer_spend_concentration, reports.SPEND_CONCENTRATION_SQL),
    (reports.customer_cohort_retention, reports.COHORT_RETENTION_SQL),
    (reports.customer_rfm_scores, reports.RFM_SCORES_SQL),
    (reports.top_products_per_category, reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (reports.products_bought_next, reports.NEXT_PURCHASES_SQL),
    (reports.product_flow_rank, reports.PRODUCT_PAGERANK_SQL),
    (reports.customer_identity_clusters, reports.IDENTITY_CLUSTERS_SQL),
]


@pytest.fixture(scope="module", params=["small_export", "odd_export", "empty_export"])
def comparisons(request, spark) -> dict[tuple, Future]:
    """Run the selected comparisons concurrently on one export, since a single case leaves most cores idle.

    The edge-case export (`odd_export`) exercises the large-table code paths in a time zone far from UTC.
    """
    export = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        params["case"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(query, sql) -> None:
        assert_matches_sql(query(spark, export), sql, export)

    spark_conf = (
        LARGE_TABLE_CONF | NON_UTC_TIME_ZONE_CONF
        if request.param == "odd_export"
        else {}
    )
    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("case", CASES, ids=[query.__name__ for query, _ in CASES])
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
