"""The shop's data model: schemas, primary keys and value ranges for its three tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Loads a table by name. Jobs call it only when they are about to read that table.
Source = Callable[[str], DataFrame]

MONEY = DecimalType(12, 2)

PRIMARY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
}

SCHEMAS = {
    "customers": StructType(
        [
            StructField("customer_id", LongType()),
            StructField("first_name", StringType()),
            StructField("last_name", StringType()),
            StructField("email", StringType()),
            StructField("country", StringType()),
        ]
    ),
    "orders": StructType(
        [
            StructField("order_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("product_id", LongType()),
            StructField("quantity", IntegerType()),
            StructField("total_amount", MONEY),
            StructField("status", StringType()),
            StructField("order_date", TimestampNTZType()),
        ]
    ),
    "products": StructType(
        [
            StructField("product_id", LongType()),
            StructField("name", StringType()),
            StructField("category", StringType()),
            StructField("price", MONEY),
        ]
    ),
}

# Expected values in the shop's database. Ranges are inclusive.
CATEGORIES = ("Electronics", "Clothing", "Books", "Sports", "Home")
STATUSES = ("completed", "pending", "cancelled", "refunded")
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (5, 500)

# An order starts as pending. Of the terminal statuses, only completed counts as revenue.
PENDING = "pending"
COMPLETED = "completed"
LOST_STATUSES = ("cancelled", "refunded")

# Stored by the shop for accounts that did not provide an email address.
PLACEHOLDER_EMAIL = "no-address@shop.example"
