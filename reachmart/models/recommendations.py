"""Top-n campaign recommendations for each user.

A campaign's score is its *trend*, a time-decayed count of users who clicked it, times its highest *lift*
from any campaign the user has clicked. Lift measures how much more often than by chance users clicked two
campaigns consecutively, so computing it is linear in the number of clicks.

Each seed campaign, and the trend alone, thus defines a ranked candidate list. A user's top n campaigns are
among the first n unclicked entries of each of their lists. The head of every list is therefore read first,
and the tail only if the head has too few unclicked entries. This gives the model's exact top n without a
user-campaign cross join, and the cost is bounded by the list lengths even for a user who clicked everything.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import DAY
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.models.fitting import CUTOFF
from reachmart.operators.scans import with_row_number
from reachmart.operators.skew import splittable_join
from reachmart.session import materialize
from reachmart.sources.feeds import CLICKS, Source, read_feed, union_all

NUM_RECOMMENDATIONS = 5
TREND_HALF_LIFE = 5 * DAY

# Weight of a fully decayed click, so that inactive campaigns rank by their historical reach.
TREND_FLOOR = 0.01

# Pseudo-count added to both the observed and expected transition counts to shrink the lift of rare pairs.
LIFT_SMOOTHING = 2

_USER_CAMPAIGN_KEYS = ["user_id", "campaign_id"]


def build_click_histories(clicks: DataFrame, cutoff: int) -> DataFrame:
    """Return one row per user and campaign clicked before the cutoff, ranked by recency of the first click.

    Clicks are aggregated first, so even a hot user's window partition has only one row per campaign.
    """
    past_clicks = clicks.filter(
        all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS) & (F.col("time") < cutoff)
    )
    first_clicks = past_clicks.groupBy(*_USER_CAMPAIGN_KEYS).agg(
        F.min("time").alias("time")
    )
    recency_window = Window.partitionBy("user_id").orderBy(
        F.desc("time"), "campaign_id"
    )
    return first_clicks.withColumns(
        {
            "recency": F.row_number().over(recency_window),
            "neighbour": F.lead("campaign_id").over(recency_window),
            "campaigns_clicked": F.count("*").over(Window.partitionBy("user_id")),
        }
    )


def rank_candidates(histories: DataFrame, cutoff: int) -> DataFrame:
    """Rank candidates per seed campaign as ``seed, campaign_id, score, rank``. A null seed marks the trend list."""
    decay_weight = TREND_FLOOR + F.pow(0.5, (cutoff - F.col("time")) / TREND_HALF_LIFE)
    # Decimal sums are order-independent, which keeps ties and ranks deterministic.
    trends = histories.groupBy("campaign_id").agg(
        F.sum(decay_weight.cast("decimal(8, 7)")).cast("double").alias("score")
    )

    campaign_pair = F.array("campaign_id", "neighbour")
    transitions = histories.filter(all_not_null("neighbour")).select(
        F.explode(F.array(campaign_pair, F.reverse(campaign_pair))).alias("ends")
    )
    pair_counts = transitions.groupBy(
        F.col("ends")[0].alias("seed"), F.col("ends")[1].alias("campaign_id")
    ).count()
    marginals = pair_counts.groupBy("campaign_id").agg(F.sum("count").alias("margin"))
    expected_count = (
        F.col("seed_margin")
        / pair_counts.agg(F.sum("count")).scalar()
        * F.col("margin")
    )
    lift_scores = (
        pair_counts.join(marginals.toDF("seed", "seed_margin"), "seed")
        .join(marginals.join(trends, "campaign_id"), "campaign_id")
        .withColumn(
            "lift",
            (F.col("count") + LIFT_SMOOTHING) / (expected_count + LIFT_SMOOTHING),
        )
        .filter(F.col("lift") > 1)
        .select("seed", "campaign_id", (F.col("score") * F.col("lift")).alias("score"))
    )
    # Wrap the seed in a struct to get a null-safe join key, since the trend list's seed is null.
    candidates = union_all([lift_scores, trends]).withColumn("seed", F.struct("seed"))
    return with_row_number(
        candidates, ["seed"], [F.desc("score"), "campaign_id"], "rank"
    )


def recommend(
    clicks: DataFrame, cutoff: int = CUTOFF, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For each user who clicked before the cutoff, return the ``top_n`` campaigns clicked only by other users."""
    histories = materialize(build_click_histories(clicks, cutoff))
    candidates = materialize(rank_candidates(histories, cutoff))
    seeds = union_all(
        [
            histories.withColumnRenamed("campaign_id", "seed"),
            histories.filter(F.col("recency") == 1),
        ]
    )
    seeds = seeds.select("user_id", F.struct("seed").alias("seed"), "campaigns_clicked")

    def get_unclicked_candidates(
        user_seeds: DataFrame, first_rank: int, last_rank: Column
    ) -> DataFrame:
        lookup_keys = user_seeds.select(
            "user_id",
            "seed",
            F.explode(F.sequence(F.lit(first_rank), last_rank.cast("long"))).alias(
                "rank"
            ),
        )
        return splittable_join(lookup_keys, candidates, ["seed", "rank"]).join(
            histories, _USER_CAMPAIGN_KEYS, "left_anti"
        )

    head_size = 2 * top_n
    head_candidates = materialize(get_unclicked_candidates(seeds, 1, F.lit(head_size)))
    complete_seeds = (
        head_candidates.groupBy("user_id", "seed")
        .count()
        .filter(F.col("count") >= top_n)
    )
    seeds_with_tail = (
        candidates.groupBy("seed")
        .agg(F.max("rank").alias("length"))
        .filter(F.col("length") > head_size)
    )
    incomplete_seeds = splittable_join(
        seeds.join(complete_seeds, ["user_id", "seed"], "left_anti"),
        seeds_with_tail,
        ["seed"],
    )
    tail_candidates = get_unclicked_candidates(
        incomplete_seeds,
        head_size + 1,
        F.least("length", F.col("campaigns_clicked") + top_n),
    )
    final_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "campaign_id")
    )
    return (
        head_candidates.unionByName(tail_candidates)
        .groupBy(*_USER_CAMPAIGN_KEYS)
        .agg(F.max("score").alias("score"))
        .select("user_id", final_rank.alias("place"), "campaign_id", "score")
        .filter(F.col("place") <= top_n)
    )


def campaign_recommendations(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF
) -> DataFrame:
    """Recommend five campaigns per user from the click history before the cutoff."""
    return recommend(read_feed(spark, source, CLICKS), cutoff)
