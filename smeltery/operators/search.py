"""Binary search in a sorted array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_count_below(
    df: DataFrame,
    output_col: str,
    array_col: str,
    value_col: str,
    max_length: int,
    or_equal: bool = False,
) -> DataFrame:
    """Add `output_col`, the number of elements in the ascending `array_col` below `value_col` (0 if either is null).

    The search is unrolled into one projection per bit of `max_length`. Unlike a higher-order function,
    this stays within whole-stage codegen and reads the array in place.
    """
    comparison = "<=" if or_equal else "<"
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        condition = (
            f"get({array_col}, {output_col} + {step - 1}) {comparison} {value_col}"
        )
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + IF({condition}, {step}, 0)")
        )
    return df
