"""Skew-resistant window calculations that never process a hot key in a single task.

A window partitioned by user sorts all of a hot user's rows in a single task. These operators split
the integer sort column into ranges (bands) instead. Windows are partitioned by key and band, and the
prefix aggregate of earlier bands is joined in from a summary with one row per band.

Keys and sort columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reachmart.operators.skew import find_hot_keys
from reachmart.session import materialize

# A band spans 65,536 consecutive values: about 18 hours when the sort column is in seconds.
BAND_BITS = 16


def _band_window(keys: Sequence[str], *order_cols: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_band").orderBy(*order_cols)


def _compute_band_prefixes(
    banded: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Per key and band, aggregate ``value`` over the preceding bands (``_carry``) and all bands (``_whole``)."""
    window = Window.partitionBy(*keys).orderBy("_band")
    preceding_bands = window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    aggregate = agg_func(F.col("_own"))
    summary = banded.groupBy(*keys, "_band").agg(agg_func(value).alias("_own"))
    return summary.select(
        *keys,
        "_band",
        aggregate.over(preceding_bands).alias("_carry"),
        aggregate.over(all_bands).alias("_whole")
    )


def _with_band_prefixes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    banded = materialize(df).withColumn("_band", F.shiftright(order_col, BAND_BITS))
    return banded.join(
        _compute_band_prefixes(banded, keys, agg_func, value), [*keys, "_band"]
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_col: str
) -> DataFrame:
    """Add each key's ``running_total`` of ``amount_col``, ordered by ``order_col``, and its ``grand_total``."""
    running_total = F.zeroifnull("_carry") + F.sum(amount_col).over(
        _band_window(keys, order_col)
    )
    with_prefixes = _with_band_prefixes(df, keys, order_col, F.sum, F.col(amount_col))
    return with_prefixes.select(
        *df.columns,
        running_total.alias("running_total"),
        F.col("_whole").alias("grand_total")
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add each key's ``running_max`` of ``value``, ordered by ``order_col``."""
    running_max = F.greatest("_carry", F.max(value).over(_band_window(keys, order_col)))
    return _with_band_prefixes(df, keys, order_col, F.max, value).select(
        *df.columns, running_max.alias("running_max")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1 by a distributed sort. ``order_cols`` may have any types; ``keys`` may be empty."""
    ordered = df.orderBy(*keys, *order_cols).withColumns(
        {"_id": F.monotonically_increasing_id(), "_one": F.lit(1)}
    )
    numbered = with_running_total(ordered, [*keys, "_one"], "_id", "_one")
    return numbered.select(*df.columns, F.col("running_total").alias(output_col))


def distinct_with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` and ``order_cols``, with the key's lagged ``order_cols`` as the struct ``previous``.

    Only hot keys are split into bands, by the first of ``order_cols``, which keeps the summary small.
    """
    hot_keys = find_hot_keys(df, keys)
    sort_key = F.struct(*order_cols)
    band = F.when(hot_keys.is_hot, F.shiftright(order_cols[0], BAND_BITS)).otherwise(0)
    banded = df.select(*keys, *order_cols, band.alias("_band"))
    return (
        banded.distinct()
        .withColumn("previous", F.lag(sort_key).over(_band_window(keys, *order_cols)))
        .join(
            _compute_band_prefixes(
                banded.filter(hot_keys.is_hot), keys, F.max, sort_key
            ),
            [*keys, "_band"],
            "left",
        )
        .select(*keys, *order_cols, F.coalesce("previous", "_carry").alias("previous"))
    )


def with_sliding_total(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Add ``sliding_total``: the key's sum of ``amount_col`` over ``[time + start_offset, time + end_offset]``.

    ``df`` should hold one row per key and second. Each row is replicated to the neighbouring bands whose
    frames include it. The total is a difference of two running sums, because Spark would recompute a
    sliding frame for every row.
    """
    band_bits = max(BAND_BITS, (end_offset - start_offset).bit_length())
    time = F.col("time")
    target_bands = F.sequence(
        F.shiftright(time - max(end_offset, 0), band_bits),
        F.shiftright(time - min(start_offset, 0), band_bits),
    )

    def cumulative_sum(offset: int) -> Column:
        frame = _band_window(keys, "time").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum(amount_col).over(frame), F.lit(0))

    return (
        df.withColumn("_band", F.explode(target_bands))
        .withColumn(
            "sliding_total",
            cumulative_sum(end_offset) - cumulative_sum(start_offset - 1),
        )
        .filter(F.col("_band") == F.shiftright(time, band_bits))
        .drop("_band")
    )
