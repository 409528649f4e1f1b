"""Exact percentiles of integer values, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.operators.scans import with_running_total


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and value, with ``frequency``, ``running_total``, ``grand_total`` and ``aggregates``."""
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), *aggregates
    )
    return with_running_total(histogram, keys, value_col, "frequency")


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(percentile / 100 * grand_total)``."""
    return F.min(
        F.when(
            F.col("running_total") * 100 >= F.col("grand_total") * percentile,
            F.col(value_col),
        )
    )
