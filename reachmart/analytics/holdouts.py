"""Incremental campaign lift, measured against randomised control groups.

The ``campaign_holdouts`` table lists users who were targeted like a campaign's recipients but held out,
with the ``time`` at which they would have been sent it. Unlike ``models.uplift`` this needs no modelling
assumptions, but a single campaign's control group is often too small; totals across campaigns are less noisy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.analytics.revenue import get_valid_sales
from reachmart.functions.clock import WEEK
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.operators.scans import with_sliding_total
from reachmart.session import materialize
from reachmart.sources.feeds import (
    PURCHASES,
    SENDS,
    Source,
    read_feeds,
    read_source_table,
    union_all,
)

HOLDOUTS_TABLE = "campaign_holdouts"


def measure_lift(
    sends: DataFrame,
    holdouts: DataFrame,
    purchases: DataFrame,
    window_seconds: int = WEEK,
) -> DataFrame:
    """Compare treatment and control purchases within ``window_seconds`` of each user's first send or holdout.

    Only campaigns with both groups are returned. A held-out user who was sent the campaign anyway stays in
    the control group (intention to treat). Refunds and redelivered events are excluded. The standard error
    is Welch's, and is null unless both groups have at least two users.
    """
    assignment_keys = ["campaign_id", "user_id"]
    join_keys = ["user_id", "time"]
    events = union_all(
        [
            sends.select(*assignment_keys, "time"),
            holdouts.select(*assignment_keys, "time", F.col("time").alias("held_at")),
        ]
    )
    start_time = F.coalesce(F.min("held_at"), F.min("time"))
    is_control = F.min("held_at").isNotNull()
    assignments = events.filter(all_not_null_with_valid_time(*assignment_keys)).groupBy(
        *assignment_keys
    )
    assignments = materialize(
        assignments.agg(start_time.alias("time"), is_control.alias("is_control"))
    )

    sales = get_valid_sales(purchases).select(*join_keys, F.lit(1).alias("bought"))
    sales_per_second = (
        union_all([sales, assignments.select(*join_keys)])
        .groupBy(*join_keys)
        .agg(F.count("bought").alias("bought"))
    )
    outcomes = assignments.join(
        with_sliding_total(sales_per_second, ["user_id"], "bought", 0, window_seconds),
        join_keys,
    )

    def aggregate_group_stats(in_group: Column) -> Column:
        outcome = F.when(in_group, F.col("sliding_total"))
        variance_of_mean = F.try_divide(F.var_samp(outcome), F.count(outcome))
        return F.struct(
            F.count(outcome).alias("users"),
            F.sum(outcome).alias("purchases"),
            variance_of_mean.alias("noise"),
        )

    treatment, control = F.col("sent"), F.col("held")
    return (
        outcomes.groupBy("campaign_id")
        .agg(
            aggregate_group_stats(~F.col("is_control")).alias("sent"),
            aggregate_group_stats(F.col("is_control")).alias("held"),
        )
        .filter((treatment.users > 0) & (control.users > 0))
        .select(
            "campaign_id",
            treatment.users.alias("recipients"),
            treatment.purchases.alias("recipient_purchases"),
            control.users.alias("controls"),
            control.purchases.alias("control_purchases"),
            (
                treatment.purchases
                - treatment.users * control.purchases / control.users
            ).alias("incremental_purchases"),
            (treatment.users * F.sqrt(treatment.noise + control.noise)).alias(
                "standard_error"
            ),
        )
    )


def holdout_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each campaign's incremental purchases within a week, against its randomised control group."""
    feeds = read_feeds(spark, source, (SENDS, PURCHASES))
    return measure_lift(
        feeds[SENDS], read_source_table(spark, source, HOLDOUTS_TABLE), feeds[PURCHASES]
    )
