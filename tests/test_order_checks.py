from datetime import datetime, timedelta
from decimal import Decimal

from smeltery.quality.labels import standardize_labels
from smeltery.quality.orders import (
    find_amount_mismatches,
    quarantine_orders,
    find_duplicate_orders,
)
from smeltery.reports.revenue import standardized_revenue
from smeltery.shop import SCHEMAS
from smeltery.sources.versioned import VersionedTable
from tests.support import create_dataframe, rows

NOW = datetime(2026, 2, 1)


def test_quarantine_records_all_reasons_and_counts_failures_per_rule(spark, tmp_path):
    orders = [
        (1, 1, 1, 5, Decimal("0.01"), "refunded", NOW),
        (2, 1, 1, 1, Decimal(9), "pending", datetime(2025, 2, 1)),
        (3, None, None, None, None, None, None),
        (4, 2, 1, 6, Decimal(9), "Pending", NOW + timedelta(microseconds=1)),
    ]
    accepted = VersionedTable(spark, str(tmp_path / "a"))
    quarantine = VersionedTable(spark, str(tmp_path / "q"))
    dimensions = [
        create_dataframe(spark, f"{name}_id bigint", [(1,), (None,)])
        for name in ("customer", "product")
    ]
    failures = quarantine_orders(
        create_dataframe(spark, SCHEMAS["orders"], orders),
        *dimensions,
        NOW,
        accepted,
        quarantine,
    )
    assert failures == {
        "customer": 2,
        "product": 1,
        "quantity": 2,
        "amount": 1,
        "status": 2,
        "date": 2,
    }
    assert rows(accepted.read()) == rows(orders[:2])
    assert dict(quarantine.read().select("order_id", "reasons").collect()) == {
        3: "customer,product,quantity,amount,status,date",
        4: "customer,quantity,status,date",
    }


def test_expected_amount_is_nearest_valid_total_and_lower_on_tie(spark):
    prices = create_dataframe(
        spark,
        "product_id bigint, price decimal(12,2)",
        [(1, Decimal(10)), (1, Decimal(20)), (2, None)],
    )
    cases = [
        (1, 2, "40"),
        (1, 2, "30"),
        (1, -2, "-30"),
        (1, 3, "59.99"),
        (1, 0, "0"),
        (1, 0, "5"),
        (2, 1, "5"),
    ]
    orders = [
        (n, 1, product_id, quantity, Decimal(total), None, None)
        for n, (product_id, quantity, total) in enumerate(cases)
    ]
    mismatches = find_amount_mismatches(
        create_dataframe(spark, SCHEMAS["orders"], orders), prices
    )
    assert dict(mismatches.select("order_id", "expected_amount").collect()) == {
        1: 20,
        2: -40,
        3: 60,
        5: 0,
    }


def test_amount_check_keeps_cent_precision_at_maximum_values(spark):
    max_amount = Decimal("9999999999.99")
    max_quantity = 2**31 - 1
    prices = create_dataframe(
        spark,
        "product_id bigint, price decimal(12,2)",
        [(1, max_amount), (2, Decimal("4.00"))],
    )
    cases = [
        (1, 1, max_amount),
        (1, max_quantity, max_amount),
        (2, max_quantity, Decimal(4 * max_quantity)),
    ]
    cases += [(2, max_quantity, 4 * max_quantity + Decimal("0.01"))]
    orders = create_dataframe(
        spark,
        SCHEMAS["orders"],
        [(n, 1, *case, None, None) for n, case in enumerate(cases)],
    )
    mismatches = find_amount_mismatches(orders, prices).select(
        "order_id", "expected_amount"
    )
    assert dict(mismatches.collect()) == {
        1: max_amount * max_quantity,
        3: 4 * max_quantity,
    }


def test_chained_duplicates_map_to_original_order(spark):
    offset_seconds = {9: 0, 3: 60, 4: 60, 2: 120, 7: 180.000001, 1: 181}
    orders = [
        (n, 1, 1, 1, Decimal(9), None, NOW + timedelta(seconds=offset))
        for n, offset in offset_seconds.items()
    ]
    duplicates = find_duplicate_orders(
        create_dataframe(spark, SCHEMAS["orders"], orders)
    )
    assert dict(duplicates.select("order_id", "original_order_id").collect()) == {
        3: 9,
        4: 9,
        2: 9,
        1: 7,
    }


def test_labels_are_standardized_to_most_frequent_spelling(spark):
    expected_labels = {
        "Home": "Home",
        "home": "Home",
        "\tHOME\u00a0": "Home",
        "H ome": "H ome",
        "b": "B",
        "B": "B",
    }
    expected_labels |= {" ": None, "": None, None: None}
    labels = create_dataframe(
        spark,
        "given string, label string",
        [(raw, raw) for raw in [*expected_labels, "Home"]],
    )
    assert rows(standardize_labels(labels, "label")) == rows(
        [*expected_labels.items(), ("Home", "Home")]
    )


def test_revenue_is_counted_when_variant_spelling_outnumbers_canonical(spark):
    statuses = ["Completed", "Completed", "Completed ", "completed", "pending"]
    order_rows = [
        (n, 1, n % 3, 1, Decimal(5), status, NOW) for n, status in enumerate(statuses)
    ]
    orders = create_dataframe(spark, SCHEMAS["orders"], order_rows)
    products = create_dataframe(
        spark,
        "product_id bigint, category string",
        [(0, "BOOKS"), (1, "BOOKS"), (2, "Books")],
    )
    assert rows(standardized_revenue(orders, products)) == rows([("Books", 20, 4, 5)])
