"""Standardization of inconsistent status, category and country spellings.

The marts match strings exactly, so 'Completed ' is excluded from revenue and 'books' becomes a separate category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_text
from smeltery.operators.joins import join_dimension
from smeltery.operators.unions import union_with_label
from smeltery.shop import CATEGORIES, STATUSES, Source
from smeltery.sources.scratch import materialize

# The categorical column of each table, expected to hold one of a small set of values.
LABEL_COLUMNS = {"customers": "country", "orders": "status", "products": "category"}
_CANONICAL_VALUES = {"status": STATUSES, "category": CATEGORIES}


def spellings(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct `spelling` in a string column with its `row_count` and canonical form (`standard`).

    Spellings that differ only in case and padding share a canonical form. Known statuses and categories use the
    predefined value. Other labels use the most frequent spelling, or the smallest on a tie. Blanks map to null.
    """
    spelling_counts = (
        df.dropna(subset=[column])
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("label", normalize_text("spelling"))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    predefined = [
        F.when(F.col("label") == value.lower(), value)
        for value in _CANONICAL_VALUES.get(column, ())
    ]
    canonical = F.coalesce(*predefined, F.when(F.col("label") != "", most_frequent))
    canonical_labels = spelling_counts.groupBy("label").agg(canonical.alias("standard"))
    return spelling_counts.join(canonical_labels, "label").select(
        "spelling", "row_count", "standard"
    )


def all_spellings(source: Source) -> DataFrame:
    """Union the `spellings` of all label columns, identified by `column_name`."""
    return union_with_label(
        {
            column: spellings(source(table), column)
            for table, column in LABEL_COLUMNS.items()
        },
        "column_name",
    )


def standardize_labels(df: DataFrame, column: str) -> DataFrame:
    """Replace each value in a string column with its canonical spelling, and blank values with null."""
    lookup = materialize(
        spellings(df, column).select(F.col("spelling").alias(column), "standard"),
        "spellings",
    )
    return (
        join_dimension(df, lookup, [column], "left")
        .withColumn(column, F.col("standard"))
        .select(*df.columns)
    )
