"""Markov chain attribution: the removal effect of each campaign on users' click journeys.

Journeys are modelled as a random walk from a start state, through campaigns, to conversion or drop-off.
With Q the transition matrix over all states except drop-off, the fundamental matrix N = (I - Q)^-1 holds
the expected visits from each state to every other. A walk reaches campaign c with probability
N[start, c] / N[c, c] and converts from there with probability N[c, conversion]. Their product is the
conversion probability lost by removing c.

The chain is fitted to the observed journeys, so N[start, c] is simply the mean visits to c per journey.
The other two values come from ``operators.walks``, which never materializes N.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.operators.scans import distinct_with_previous
from reachmart.operators.skew import splittable_join
from reachmart.operators.walks import solve_random_walks
from reachmart.session import materialize
from reachmart.sources.feeds import CLICKS, PURCHASES, Source, read_feeds, union_all


def count_journey_transitions(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count transitions from ``origin`` to ``target``. A null origin is the start state; a null target is conversion.

    Drop-offs are implicit: they are the visits to a campaign that have no outgoing transition.
    """
    timeline = union_all(
        [
            clicks.filter(
                all_not_null_with_valid_time("user_id", "campaign_id")
            ).select("user_id", "time", "campaign_id"),
            purchases.filter(all_not_null_with_valid_time("user_id")).select(
                "user_id", "time"
            ),
        ]
    )
    events = timeline.withColumn("is_purchase", F.isnull("campaign_id"))
    return (
        distinct_with_previous(
            events, ["user_id"], ["time", "is_purchase", "campaign_id"]
        )
        .select(
            F.col("previous.campaign_id").alias("origin"),
            F.col("campaign_id").alias("target"),
        )
        .filter(~F.equal_null("origin", "target"))
        .groupBy("origin", "target")
        .agg(F.count("*").alias("steps"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each campaign's conversion probability and the share of all conversions lost if it were removed."""
    transitions = materialize(transitions)
    is_conversion = F.isnull("target")
    campaigns = materialize(
        transitions.groupBy(F.coalesce("target", "origin").alias("state")).agg(
            _sum_steps_where(~is_conversion).alias("visits"),
            _sum_steps_where(is_conversion).alias("conversions"),
        )
    )
    (total_conversions,) = campaigns.agg(F.sum("conversions")).first()
    origin_visits = campaigns.select(F.col("state").alias("origin"), "visits")
    campaign_transitions = splittable_join(
        transitions.filter(all_not_null("origin", "target")), origin_visits, ["origin"]
    )
    solution = solve_random_walks(
        campaigns.select(
            "state", (F.col("conversions") / F.col("visits")).alias("reward")
        ),
        campaign_transitions.select(
            "origin", "target", (F.col("steps") / F.col("visits")).alias("chance")
        ),
    )
    removal_effect = (
        F.col("visits")
        / F.col("own_visits")
        * F.col("value")
        / F.lit(total_conversions or None)
    )
    output_columns = "campaign_id", "conversion_chance", "removal_effect"
    return (
        campaigns.join(solution, "state")
        .select("state", "value", removal_effect)
        .toDF(*output_columns)
    )


def _sum_steps_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("steps")).otherwise(0))


def markov_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report each campaign's removal effect: the share of conversions that click journeys would lose without it."""
    feeds = read_feeds(spark, source, (CLICKS, PURCHASES))
    return compute_removal_effects(
        count_journey_transitions(feeds[CLICKS], feeds[PURCHASES])
    )
