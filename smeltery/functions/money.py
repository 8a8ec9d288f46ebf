"""Sum, mean and ratio expressions. Monetary values stay decimal, so results don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"
MONEY_MEAN_TYPE = "decimal(16,6)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as a fixed decimal type, so that re-aggregating doesn't widen the precision."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_mean(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` rounded half up to six decimal places, or null if `count` is zero."""
    return F.try_divide(total, count).cast(MONEY_MEAN_TYPE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two places; null if `denominator` is zero.

    Uses decimal division, because with doubles 29 out of 800 evaluates to just below 3.625 and rounds down.
    """
    return (
        F.try_divide(numerator.cast("decimal(20,0)"), denominator).cast("decimal(24,4)")
        * 100
    ).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
