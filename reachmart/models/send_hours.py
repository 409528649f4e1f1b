"""Send-time optimization: the best hour of the day to send cards to each user.

Each user's hourly activity histogram is combined with a population prior and smoothed with a circular
von Mises kernel, and the peak hour is selected. The kernel concentration and prior strength are tuned by
grid search, predicting the last two weeks before the cutoff from the preceding weeks.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import HOUR, WEEK
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.models.fitting import CUTOFF
from reachmart.session import materialize
from reachmart.sources.feeds import (
    BEHAVIORS,
    REACH_FEEDS,
    Feeds,
    Source,
    read_feeds,
    union_feeds,
)

VALIDATION_PERIOD = 2 * WEEK

# Hyperparameter grid: kernel concentration, and prior strength in active hours. Ties go to the first combination.
CONCENTRATIONS = (2, 1, 4, 8)
PRIOR_HOURS = (0.5, 2, 8)

_HOURS = range(24)


def build_hour_histograms(feeds: Feeds, cutoff: int) -> DataFrame:
    """Count distinct active hours by hour of day in four periods, for each user active before the cutoff.

    ``known`` ends at the cutoff and is split into ``early`` (training) and ``recent`` (validation); ``later`` follows it.
    """
    time = F.col("time")
    validation_start = cutoff - VALIDATION_PERIOD
    periods = {
        "early": time < validation_start,
        "recent": time.between(validation_start, cutoff - 1),
        "later": time >= cutoff,
    }
    active_hours = (
        union_feeds(feeds, "user_id", "time")
        .filter(all_not_null_with_valid_time("user_id"))
        .groupBy("user_id", F.floor(time / HOUR).alias("hour"))
        .agg(*(F.bool_or(in_period).alias(name) for name, in_period in periods.items()))
        .withColumn("known", F.col("early") | F.col("recent"))
    )
    period_names = [*periods, "known"]
    counts = F.struct(*(F.count_if(name).alias(name) for name in period_names)).alias(
        "counts"
    )
    hourly_counts = active_hours.groupBy(
        "user_id", (F.col("hour") % 24).cast("int").alias("hour")
    ).agg(counts)
    users = hourly_counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "counts"))).alias("day")
    )
    dense_counts = F.transform(F.lit(list(_HOURS)), lambda hour: F.col("day")[hour])
    histograms = (
        F.transform(dense_counts[name], lambda count: F.zeroifnull(count)).alias(name)
        for name in period_names
    )
    return users.select("user_id", *histograms).filter(F.array_max("known") > 0)


def choose_send_hours(feeds: Feeds, cutoff: int = CUTOFF) -> DataFrame:
    """Return each user's ``send_hour`` with metrics to evaluate it.

    ``later_hours`` counts active hours from the cutoff on, and ``hits`` those within an hour of the send hour.
    """
    users = materialize(build_hour_histograms(feeds, cutoff))
    validation_users = users.filter(F.array_max("early") > 0)
    param_grid = list(product(CONCENTRATIONS, PRIOR_HOURS))
    prior_distribution = _mean_hourly_distribution(validation_users, "early")
    peak_hours = (
        _estimate_peak_hour("early", prior_distribution, *params).alias(f"peak_{index}")
        for index, params in enumerate(param_grid)
    )
    predictions = validation_users.select("recent", *peak_hours)
    hits = predictions.agg(
        *(
            F.zeroifnull(F.sum(_count_near_hour("recent", peak_column)))
            for peak_column in predictions.columns[1:]
        )
    ).first()

    send_hour = _estimate_peak_hour(
        "known", _mean_hourly_distribution(users, "known"), *param_grid[np.argmax(hits)]
    )
    metrics = _histogram_total("later").alias("later_hours"), _count_near_hour(
        "later", "send_hour"
    ).alias("hits")
    return users.withColumn("send_hour", send_hour).select(
        "user_id", "send_hour", *metrics
    )


def _histogram_total(histogram_column: str) -> Column:
    return F.aggregate(histogram_column, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_near_hour(histogram_column: str, hour_column: str) -> Column:
    return sum(
        F.col(histogram_column)[F.pmod(F.col(hour_column) + offset, 24)]
        for offset in (-1, 0, 1)
    )


def _mean_hourly_distribution(users: DataFrame, histogram_column: str) -> np.ndarray:
    """Return the mean share of activity in each hour of the day, weighting all users equally."""
    shares = (
        F.zeroifnull(F.avg(F.col(histogram_column)[hour] / F.col("total")))
        for hour in _HOURS
    )
    return np.array(
        users.withColumn("total", _histogram_total(histogram_column))
        .agg(*shares)
        .first()
    )


def _estimate_peak_hour(
    histogram_column: str,
    prior_distribution: np.ndarray,
    concentration: float,
    prior_hours: float,
) -> Column:
    kernel = np.exp(
        concentration * (np.cos(np.subtract.outer(_HOURS, _HOURS) * np.pi / 12) - 1)
    )

    def find_peak_hour(histograms: pa.Array) -> pa.Array:
        density = (
            histograms.flatten().to_numpy().reshape(-1, 24)
            + prior_hours * prior_distribution
        ) @ kernel
        # Round so that ties go to the earliest hour, regardless of the prior's floating-point summation order.
        return pa.array(density.round(8).argmax(axis=1), pa.int32())

    return F.arrow_udf(find_peak_hour, "int")(histogram_column)


def best_send_hour(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the best UTC hour to send cards to each user from their activity before the cutoff."""
    return choose_send_hours(
        read_feeds(spark, source, (*REACH_FEEDS, BEHAVIORS)), cutoff
    )
