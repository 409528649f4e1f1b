"""As-of join: match each row to the nearest one in time, in linear work where a range join is quadratic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.operators.scans import with_running_max
from reachmart.operators.skew import find_hot_keys, splittable_join
from reachmart.session import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``time``.

    The struct ``match`` holds the right row's ``time`` and other non-key columns, whose smallest values
    break ties. It is null if there is no such row within ``tolerance`` seconds. With ``forward``, the
    earliest right row at or after the left row is used. Join keys and times must not be null.
    """
    value_columns = [
        column for column in right.columns if column not in (*keys, "time")
    ]
    right = right.select(*keys, "time", F.struct("time", *value_columns).alias("match"))
    sort_key = -F.col("time") if forward else F.col("time")

    combined = left.unionByName(right, allowMissingColumns=True)
    hot_keys = find_hot_keys(combined, keys)
    matched = _match_non_hot_keys(combined.filter(~hot_keys.is_hot), keys, sort_key)
    if hot_keys:
        matched = matched.unionByName(
            _match_hot_keys(
                materialize(combined.filter(hot_keys.is_hot)), keys, sort_key
            )
        )
    if tolerance is None:
        return matched
    return matched.withColumn(
        "match",
        F.when(F.abs(F.col("time") - F.col("match.time")) <= tolerance, F.col("match")),
    )


def _match_non_hot_keys(
    combined: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Sort both sides together in one shuffle and forward-fill the last right row onto each left row."""
    window = Window.partitionBy(*keys).orderBy(sort_key, F.desc_nulls_last("match"))
    nearest_match = F.last("match", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    left_rows = combined.withColumn("_nearest", nearest_match).filter(F.isnull("match"))
    return left_rows.drop("match").withColumnRenamed("_nearest", "match")


def _match_hot_keys(
    combined: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Aggregate both sides to one row per key and second, match with a range-bucketed running max, and join back."""
    per_second = (
        combined.groupBy(*keys, "time")
        .agg(F.min("match").alias("match"))
        .withColumn("_position", sort_key)
    )
    matches = with_running_max(
        per_second,
        keys,
        "_position",
        F.when(F.isnotnull("match"), F.struct("_position", "match")),
    )
    matches = matches.select(*keys, "time", "running_max.match")
    return splittable_join(
        combined.filter(F.isnull("match")).drop("match"), matches, [*keys, "time"]
    )
