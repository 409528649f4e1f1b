"""Forecast each campaign's reach for the next week.

One linear model, shared by all campaigns, is fitted on every earlier pair of consecutive weeks. Its
features are the distinct users reached in a week's trailing seven, three and one days, which distinguish
a campaign that is ramping up from one that has stopped sending.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.clock import DAY, WEEK
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.models.fitting import CUTOFF, fit_linear_regression
from reachmart.session import materialize
from reachmart.sources.feeds import (
    IMPRESSIONS,
    SENDS,
    Feeds,
    Source,
    is_from_feed,
    read_feeds,
    union_feeds,
)

AUDIENCES = {"viewers": IMPRESSIONS, "recipients": SENDS}
TRAILING_WINDOW_DAYS = (7, 3, 1)


def count_weekly_audiences(feeds: Feeds, cutoff: int) -> DataFrame:
    """Count distinct users per campaign and ``week`` as ``<audience>_<days>``. The last week, 0, starts at the cutoff."""
    seconds_since_cutoff = F.col("time") - cutoff
    seconds_to_week_end = WEEK - F.pmod(seconds_since_cutoff, WEEK)
    user_weeks = (
        union_feeds(feeds, "campaign_id", "user_id", "time")
        .filter(
            all_not_null_with_valid_time("campaign_id", "user_id")
            & (F.col("time") < cutoff + WEEK)
        )
        .groupBy(
            "campaign_id", F.floor(seconds_since_cutoff / WEEK).alias("week"), "user_id"
        )
        .agg(
            *(
                F.min(F.when(is_from_feed(feed), seconds_to_week_end)).alias(name)
                for name, feed in AUDIENCES.items()
            )
        )
    )
    return user_weeks.groupBy("campaign_id", "week").agg(
        *(
            F.count_if(F.col(name) <= days * DAY).alias(f"{name}_{days}")
            for name in AUDIENCES
            for days in TRAILING_WINDOW_DAYS
        )
    )


def forecast_reach(feeds: Feeds, cutoff: int = CUTOFF) -> DataFrame:
    """Return last week's viewers and next week's actual and forecast viewers per campaign seen before the cutoff."""
    weekly_audiences = materialize(count_weekly_audiences(feeds, cutoff))
    week, viewers = F.col("week"), F.col("viewers_7")
    labels = weekly_audiences.select(
        "campaign_id", (week - 1).alias("week"), viewers.alias("next_viewers")
    )
    train_df = weekly_audiences.filter(week < -1).join(
        labels, ["campaign_id", "week"], "left"
    )
    naive_coefficients = {
        f"{name}_{days}": 0.0 for name in AUDIENCES for days in TRAILING_WINDOW_DAYS
    } | {"viewers_7": 1.0}
    # A count's variance grows with its size, so large campaigns are down-weighted.
    weight = 1 / (1 + viewers + F.col("recipients_7"))
    forecast = fit_linear_regression(
        train_df, naive_coefficients, F.zeroifnull("next_viewers"), weight
    )

    def value_in_week(week_offset: int, value: Column) -> Column:
        return F.zeroifnull(F.max(F.when(week == week_offset, value)))

    return (
        weekly_audiences.groupBy("campaign_id")
        .agg(
            value_in_week(-1, viewers).alias("last_week_viewers"),
            value_in_week(0, viewers).alias("actual_viewers"),
            value_in_week(-1, F.greatest(forecast, F.lit(0.0))).alias(
                "forecast_viewers"
            ),
            F.bool_or(week < 0).alias("is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )


def campaign_reach_forecast(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF
) -> DataFrame:
    """Forecast how many users each campaign will reach next week from earlier weeks of sends and impressions."""
    return forecast_reach(read_feeds(spark, source, list(AUDIENCES.values())), cutoff)
