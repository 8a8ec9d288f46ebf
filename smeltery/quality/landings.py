"""Audits of the Bronze history. Each uses partial aggregation to combine duplicate rows before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions.money import money_sum
from smeltery.operators.distinct import distinct_subtotals
from smeltery.operators.latest import descending_window, latest_by_key
from smeltery.operators.skew import HotKeys
from smeltery.operators.unions import union_with_label, union_all
from smeltery.shop import PRIMARY_KEYS
from smeltery.stamps import DAY_COLUMNS, source_columns


def batch_audit(landed: DataFrame, key: str) -> DataFrame:
    """Compute row, id and duplicate counts and the ingestion timestamp range per run and ingestion date."""
    batch_columns = ["run_id", "ingestion_date"]
    ts_column = "ingestion_timestamp"
    count_exprs = [
        F.count("*").alias("rows"),
        F.count(ts_column).alias("stamped"),
        F.count(key).alias("with_id"),
    ]
    subtotals = distinct_subtotals(
        landed,
        key,
        batch_columns,
        *count_exprs,
        F.min(ts_column).alias("first"),
        F.max(ts_column).alias("last")
    )
    distinct_rows = landed.distinct().select(
        *batch_columns, F.lit(True).alias("original")
    )
    return (
        union_all([subtotals, distinct_rows])
        .groupBy(*batch_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("stamped").alias("stamped_rows"),
            F.sum("distinct_count").alias("id_count"),
            (F.sum("rows") - F.sum("with_id")).alias("null_id_rows"),
            (F.sum("rows") - F.count("original")).alias("repeated_rows"),
            F.min("first").alias("first_stamp"),
            F.max("last").alias("last_stamp"),
        )
    )


def batch_totals(bronze_orders: DataFrame) -> DataFrame:
    """Compute control totals per batch of orders, to verify that later appends have not modified it."""
    return bronze_orders.groupBy("run_id", "ingestion_timestamp", *DAY_COLUMNS).agg(
        F.count("*").alias("row_count"), money_sum("total_amount").alias("amount_sum")
    )


def day_totals(bronze_orders: DataFrame) -> DataFrame:
    """Compute control totals per daily partition of orders, to verify that compaction has not lost data."""
    subtotals = distinct_subtotals(
        bronze_orders,
        "order_id",
        DAY_COLUMNS,
        F.count("*").alias("rows"),
        F.sum("total_amount").alias("amount"),
    )
    return subtotals.groupBy(*DAY_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("distinct_count").alias("id_count"),
        money_sum("amount").alias("amount_sum"),
    )


def run_completeness(
    landed: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Classify each run that has ingestion metadata as 'ok', 'short' or 'missing' for each table.

    A run is short if its distinct id count is below `min_percent` of the running maximum across runs.
    """

    def count_ids(name: str) -> DataFrame:
        with_metadata = landed[name].dropna(subset=["run_id", "ingestion_timestamp"])
        subtotals = distinct_subtotals(
            with_metadata,
            PRIMARY_KEYS[name],
            ["run_id"],
            F.min("ingestion_timestamp").alias("stamp"),
        )
        return subtotals.withColumnRenamed("distinct_count", name)

    runs = (
        union_all(map(count_ids, landed))
        .groupBy("run_id")
        .agg(
            F.min("stamp").alias("started_at"),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in landed]
        )
    )
    id_count = F.col("id_count")
    expected = F.col("expected_count")
    verdict = (
        F.when(id_count == 0, "missing")
        .when(id_count * 100 < expected * min_percent, "short")
        .otherwise("ok")
    )
    return (
        runs.unpivot(["run_id", "started_at"], list(landed), "table_name", "id_count")
        .withColumn(
            "expected_count",
            F.max(id_count).over(
                Window.partitionBy("table_name").orderBy("started_at")
            ),
        )
        .select(
            "run_id",
            "table_name",
            "started_at",
            id_count,
            expected,
            verdict.alias("verdict"),
        )
    )


def column_profile(landed: DataFrame) -> DataFrame:
    """Profile source columns per ingestion date: null and exact distinct counts, plus blanks and max length for strings.

    Each column is scanned separately and aggregated in its native type. With Parquet, no value is read twice.
    """

    def compute_subtotals(name: str) -> DataFrame:
        agg_exprs = [F.count("*").alias("rows"), F.count(name).alias("filled")]
        if isinstance(landed.schema[name].dataType, StringType):
            agg_exprs += [
                F.count_if(F.trim(name) == "").alias("blanks"),
                F.max(F.length(name)).alias("longest"),
            ]
        else:
            agg_exprs += [
                F.lit(None).cast("bigint").alias("blanks"),
                F.lit(None).cast("int").alias("longest"),
            ]
        return distinct_subtotals(landed, name, ["ingestion_date"], *agg_exprs)

    subtotals = union_with_label(
        {name: compute_subtotals(name) for name in source_columns(landed)},
        "column_name",
    )
    return subtotals.groupBy("ingestion_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("filled")).alias("null_count"),
        F.sum("distinct_count").alias("distinct_count"),
        F.sum("blanks").alias("blank_count"),
        F.max("longest").alias("max_length"),
    )


def tie_conflicts(landed: DataFrame, key: str) -> DataFrame:
    """Find ids with conflicting rows at their latest ingestion timestamp, where the tiebreaker picks the Silver row.

    A non-skewed id's latest rows are found and counted in one task. A hot key may have any number of tied rows,
    so it is aggregated in multiple stages, each with its own shuffle.
    """
    ts_column = "ingestion_timestamp"
    keyed_df = landed.dropna(subset=[key]).select(*source_columns(landed), ts_column)

    def count_variants(df: DataFrame) -> DataFrame:
        variants = df.groupBy(*keyed_df.columns).count()
        return variants.groupBy(key, ts_column).agg(
            F.sum("count").alias("tied_rows"), F.count("*").alias("variant_count")
        )

    skewed, non_skewed = HotKeys.of(keyed_df, [key]).split(keyed_df)
    latest = non_skewed.withColumn(
        "_rank", F.rank().over(descending_window([key], [ts_column]))
    ).filter("_rank = 1")
    ties = count_variants(latest).unionByName(
        latest_by_key(count_variants(skewed), [key], [ts_column])
    )
    return ties.filter("variant_count > 1").withColumnRenamed(key, "record_id")
