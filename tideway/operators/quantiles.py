"""Exact quantiles from histograms, for columns with far fewer distinct values than rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_ranks(
    histogram_df: DataFrame, key_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative and total weights required by ``quantile`` and ``median``.

    The histogram must have one row per key and value.
    """
    key_window = Window.partitionBy(*key_cols)
    return histogram_df.withColumns(
        {
            "_rank": F.sum(weight_col).over(key_window.orderBy(value_col)),
            "_size": F.sum(weight_col).over(key_window),
        }
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate to the smallest value whose cumulative weight fraction reaches ``probability``."""
    fraction = Fraction(probability).limit_denominator(10_000)
    meets_threshold = (
        col("_rank") * fraction.denominator >= col("_size") * fraction.numerator
    )
    return F.min(when(meets_threshold, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("_rank") * 2 > col("_size"), col(value_col)))
    return quantile(value_col, 0.5) / 2 + upper_median / 2
