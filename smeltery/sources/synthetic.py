"""Synthetic shop data of any size, for demos and load tests.

Every value is derived from a hash of the seed and the row ID, so the data is independent of partitioning
and deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.concurrency import run_concurrently
from smeltery.functions.times import timestamp_literal
from smeltery.operators.sequences import with_row_number
from smeltery.shop import (
    CATEGORIES,
    PRIMARY_KEYS,
    MONEY,
    PRICE_RANGE,
    QUANTITY_RANGE,
    STATUSES,
)
from smeltery.sources.database import Database
from smeltery.sources.files import resolve_table_path
from smeltery.sources.scratch import materialize_with_metrics

ORDER_PERIOD = timedelta(days=365)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_COUNTRIES = (
    "Argentina",
    "Canada",
    "Egypt",
    "France",
    "India",
    "Japan",
    "Kenya",
    "Norway",
    "Peru",
    "Spain",
)


@dataclass(frozen=True)
class ShopSize:
    """The number of rows to generate for each table."""

    customers: int = 100
    products: int = 50
    orders: int = 500


def synthetic_customers(
    spark: SparkSession, row_count: int, seed: int = 0
) -> DataFrame:
    """Generate customers with IDs starting at 1, pronounceable names and unique email addresses."""
    sampler = _UniformSampler(seed)
    first_name = sampler.word("first name", 2)
    last_name = sampler.word("last name", 3)
    return spark.range(1, row_count + 1).select(
        F.col("id").alias("customer_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.lower(
            F.format_string("%s.%s%d@mail.example", first_name, last_name, "id")
        ).alias("email"),
        sampler.choice("country", _COUNTRIES).alias("country"),
    )


def synthetic_products(spark: SparkSession, row_count: int, seed: int = 0) -> DataFrame:
    """Generate products with IDs starting at 1, two-word names and uniformly distributed categories and prices."""
    sampler = _UniformSampler(seed)
    price_cents = sampler.between("price", *(100 * bound for bound in PRICE_RANGE))
    return spark.range(1, row_count + 1).select(
        F.col("id").alias("product_id"),
        F.concat_ws(" ", sampler.word("brand", 2), sampler.word("model", 3)).alias(
            "name"
        ),
        sampler.choice("category", CATEGORIES).alias("category"),
        (price_cents.cast(MONEY) / 100).cast(MONEY).alias("price"),
    )


def synthetic_orders(
    customers: DataFrame,
    products: DataFrame,
    row_count: int,
    end_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Generate orders for the given customers and products, dated within the year ending at `end_time`.

    IDs may have gaps, so both tables are assigned row numbers, which each order samples as its join keys.
    """
    (indexed_customers, customer_count), (indexed_products, product_count) = (
        run_concurrently(
            customers.sparkSession,
            lambda: _index_and_count(
                customers.select("customer_id"), "customer_id", "buyer"
            ),
            lambda: _index_and_count(
                products.select("product_id", "price"), "product_id", "good"
            ),
        )
    )
    if row_count and not (customer_count and product_count):
        raise ValueError("orders need at least one customer and one product")

    sampler = _UniformSampler(seed)
    quantity = sampler.between("quantity", *QUANTITY_RANGE).cast("int")
    age_seconds = sampler.between("age", 0, int(ORDER_PERIOD.total_seconds()))
    return (
        customers.sparkSession.range(1, row_count + 1)
        .withColumn("buyer", sampler.between("customer", 1, customer_count))
        .withColumn("good", sampler.between("product", 1, product_count))
        .join(indexed_customers, "buyer")
        .join(indexed_products, "good")
        .select(
            F.col("id").alias("order_id"),
            "customer_id",
            "product_id",
            quantity.alias("quantity"),
            (F.col("price") * quantity).cast(MONEY).alias("total_amount"),
            sampler.choice("status", STATUSES).alias("status"),
            F.timestamp_add("SECOND", -age_seconds, timestamp_literal(end_time)).alias(
                "order_date"
            ),
        )
    )


def seed_database(
    spark: SparkSession,
    database: Database,
    size: ShopSize,
    end_time: datetime,
    seed: int = 0,
) -> dict[str, int]:
    """Replace the contents of a shop database with synthetic rows. The database must generate the primary keys."""
    read_table = database.source(spark)

    def generate_table(table: str) -> DataFrame:
        if table == "customers":
            df = synthetic_customers(spark, size.customers, seed)
        elif table == "products":
            df = synthetic_products(spark, size.products, seed)
        else:
            df = synthetic_orders(
                read_table("customers"),
                read_table("products"),
                size.orders,
                end_time,
                seed,
            )
        return df.drop(PRIMARY_KEYS[table])

    return database.refresh(spark, generate_table, made_late=["orders"])


def write_shop(
    spark: SparkSession,
    path_template: str,
    size: ShopSize,
    end_time: datetime,
    seed: int = 0,
) -> None:
    """Write synthetic shop tables as Parquet to new directories. `path_template` must contain `{table}`."""
    customers = synthetic_customers(spark, size.customers, seed)
    products = synthetic_products(spark, size.products, seed)
    orders = synthetic_orders(customers, products, size.orders, end_time, seed)
    for table, df in {
        "customers": customers,
        "products": products,
        "orders": orders,
    }.items():
        df.write.parquet(resolve_table_path(path_template, table))


def _index_and_count(
    df: DataFrame, sort_key: str, index_column: str
) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, index_column)
    return with_row_number(materialized_df, [sort_key], index_column), metrics["rows"]


@dataclass(frozen=True)
class _UniformSampler:
    """Deterministic uniform sampling based on the `id` column. Different salts give independent samples."""

    seed: int

    def between(self, salt: str, min_value: int, max_value: int) -> Column:
        return min_value + F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(salt), "id"),
            F.lit(max_value - min_value + 1),
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.between(salt, 0, len(options) - 1).cast("int")
        )

    def word(self, salt: str, syllable_count: int) -> Column:
        return F.initcap(
            F.concat(
                *[self.choice(f"{salt} {i}", _SYLLABLES) for i in range(syllable_count)]
            )
        )
