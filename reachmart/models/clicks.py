"""Click prediction: the probability that a user clicks a campaign soon after its first impression.

A logistic regression combines the smoothed click rates of the user, campaign, card and platform with the
number of cards sent to the user. Training examples use out-of-fold target encoding to prevent label
leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import DAY
from reachmart.functions.identifiers import all_not_null, all_not_null_with_valid_time
from reachmart.models.fitting import CUTOFF, fit_logistic_regression
from reachmart.operators.skew import splittable_join
from reachmart.session import materialize
from reachmart.sources.feeds import (
    CARD_FEEDS,
    CLICKS,
    IMPRESSIONS,
    SENDS,
    Feeds,
    Source,
    read_feeds,
)

CLICK_WINDOW = DAY
CATEGORICAL_COLUMNS = ("user_id", "campaign_id", "content_card_id", "platform")
NUM_FOLDS = 5

# Number of pseudo-observations that shrink each category's click rate toward the global rate.
SMOOTHING = 8

_USER_CAMPAIGN_KEYS = ["user_id", "campaign_id"]


def first_views(feeds: Feeds, within: int = CLICK_WINDOW) -> DataFrame:
    """Return the first impression per user and campaign, labelled ``clicked`` if a click followed ``within`` seconds."""
    is_valid = all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS)
    impression = F.struct(
        "time", "content_card_id", F.lower(F.trim("platform")).alias("platform")
    )
    first_impressions = materialize(
        feeds[IMPRESSIONS]
        .filter(is_valid)
        .groupBy(*_USER_CAMPAIGN_KEYS)
        .agg(F.min(impression).alias("first"))
    )
    clicks = splittable_join(
        feeds[CLICKS].filter(is_valid).select(*_USER_CAMPAIGN_KEYS, "time"),
        first_impressions,
        _USER_CAMPAIGN_KEYS,
    )
    click_counts = (
        clicks.filter((F.col("time") - F.col("first.time")).between(0, within))
        .groupBy(*_USER_CAMPAIGN_KEYS)
        .count()
    )
    return first_impressions.join(click_counts, _USER_CAMPAIGN_KEYS, "left").select(
        *_USER_CAMPAIGN_KEYS, "first.*", F.isnotnull("count").alias("clicked")
    )


def score_first_views(
    views: DataFrame, sends: DataFrame, cutoff: int = CUTOFF, within: int = CLICK_WINDOW
) -> DataFrame:
    """Score first views at or after the cutoff, training on those whose click window closed before it."""
    is_train = F.col("time") + within < cutoff
    is_test = F.col("time") >= cutoff
    fold = F.when(is_train, F.pmod(F.hash(*_USER_CAMPAIGN_KEYS), NUM_FOLDS))
    views = materialize(views.filter(is_train | is_test).withColumn("fold", fold))
    train_df = views.filter(is_train)
    (global_rate,) = train_df.agg(
        (F.count_if("clicked") + 1) / (F.count("*") + 2)
    ).first()

    send_counts = (
        sends.filter(all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS) & ~is_test)
        .groupBy("user_id")
        .agg(F.count("*").alias("sends"))
    )
    features_df = splittable_join(views, send_counts, ["user_id"], "left").withColumn(
        "contact", F.log1p(F.zeroifnull("sends"))
    )
    for column in CATEGORICAL_COLUMNS:
        with_fold_counts = splittable_join(
            features_df,
            _count_by_fold(train_df.filter(all_not_null(column)), column),
            [column],
            "left",
        )
        features_df = with_fold_counts.withColumns(
            _target_encoding_features(column, global_rate)
        ).drop("views", "clicks")
    feature_names = [
        *(f"{column}_odds" for column in CATEGORICAL_COLUMNS),
        "user_id_experience",
        "contact",
    ]
    features_df = materialize(
        features_df.select(*_USER_CAMPAIGN_KEYS, "time", "clicked", *feature_names)
    )

    probability = fit_logistic_regression(
        features_df.filter(is_train), list(map(F.col, feature_names)), F.col("clicked")
    )
    return features_df.filter(is_test).select(
        *_USER_CAMPAIGN_KEYS, "clicked", probability.alias("score")
    )


def _count_by_fold(train_df: DataFrame, column: str) -> DataFrame:
    """Count views and clicks per value of a categorical column, as arrays indexed by fold."""
    fold_conditions = [F.col("fold") == fold for fold in range(NUM_FOLDS)]
    return train_df.groupBy(column).agg(
        F.array(*(F.count_if(in_fold) for in_fold in fold_conditions)).alias("views"),
        F.array(
            *(F.count_if(in_fold & F.col("clicked")) for in_fold in fold_conditions)
        ).alias("clicks"),
    )


def _target_encoding_features(column: str, global_rate: float) -> dict[str, Column]:
    """Return the smoothed click log odds and the log view count, both excluding the row's own fold."""
    views, clicks = (
        F.zeroifnull(F.aggregate(count_column, F.lit(0.0), lambda acc, x: acc + x))
        - F.zeroifnull(F.get(count_column, "fold"))
        for count_column in ("views", "clicks")
    )
    odds = (clicks + SMOOTHING * global_rate) / (
        views - clicks + SMOOTHING * (1 - global_rate)
    )
    return {f"{column}_odds": F.log(odds), f"{column}_experience": F.log1p(views)}


def click_prediction(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the probability that a user clicks a campaign within a day of its first impression."""
    feeds = read_feeds(spark, source, CARD_FEEDS)
    return score_first_views(first_views(feeds), feeds[SENDS], cutoff)
