"""Purchase propensity: the probability that each user buys within the prediction horizon.

The model is trained on user snapshots taken one horizon before the cutoff, labelled by whether the user
purchased between then and the cutoff. It then scores snapshots taken at the cutoff.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.analytics.activity import build_user_timeline
from reachmart.functions.clock import DAY
from reachmart.models.fitting import CUTOFF, fit_logistic_regression
from reachmart.session import materialize
from reachmart.sources.feeds import PURCHASES, Feeds, Source, is_from_feed, read_feeds

HORIZON = 14 * DAY

# Half-lives in days of each feed's exponentially decayed event counts, capturing short- and long-term activity.
HALF_LIVES = (7, 42)


def score_purchase_propensity(
    feeds: Feeds, cutoff: int = CUTOFF, horizon: int = HORIZON
) -> DataFrame:
    """Return the ``score`` of each user seen before the cutoff, and whether they ``purchased`` within the horizon."""
    age = F.col("as_of") - F.col("time")

    def decay_weight(half_life: int) -> Column:
        return F.when(age > 0, F.pow(0.5, age / (half_life * DAY))).otherwise(0.0)

    features = {
        f"{feed.label}_{half_life}": F.log1p(
            F.sum(F.when(is_from_feed(feed), decay_weight(half_life)).otherwise(0.0))
        )
        for feed in feeds
        for half_life in HALF_LIVES
    }
    snapshots = materialize(
        build_user_timeline(feeds)
        .filter(F.col("time") < cutoff + horizon)
        .withColumn("as_of", F.explode(F.lit([cutoff - horizon, cutoff])))
        .groupBy("user_id", "as_of")
        .agg(
            F.bool_or(age > 0).alias("is_known"),
            F.bool_or(is_from_feed(PURCHASES) & (age <= 0) & (age > -horizon)).alias(
                "purchased"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("is_known")
    )
    probability = fit_logistic_regression(
        snapshots.filter(F.col("as_of") < cutoff),
        list(map(F.col, features)),
        F.col("purchased"),
    )
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "user_id", "purchased", probability.alias("score")
    )


def purchase_propensity(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict each user's probability of buying in the next two weeks from engagement before the cutoff."""
    return score_purchase_propensity(read_feeds(spark, source), cutoff)
