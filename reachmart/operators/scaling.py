"""Min-max scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(
    df: DataFrame,
    input_col: str,
    output_col: str,
    low: float,
    high: float,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: ``input_col`` rescaled to ``[low, high]``, over all rows or per ``group_keys``.

    Null values, and values whose bounds are equal, scale to null. Group keys must not be null. The
    bounds are aggregated separately, because a window would pull a whole group into one task.
    """
    bounds = F.struct(
        F.min(input_col).alias("least"), F.max(input_col).alias("greatest")
    ).alias("_bounds")
    if group_keys:
        with_bounds = df.join(df.groupBy(*group_keys).agg(bounds), list(group_keys))
    else:
        with_bounds = df.withColumn("_bounds", df.agg(bounds).scalar())
    min_value = F.col("_bounds.least")
    max_value = F.col("_bounds.greatest")
    # Divide before multiplying: the order determines the floating-point rounding of the published values.
    scale_factor = F.try_divide(F.lit(float(high - low)), max_value - min_value)
    return with_bounds.select(
        *df.columns,
        (low + (F.col(input_col) - min_value) * scale_factor).alias(output_col)
    )
