"""Incremental purchases per campaign, estimated by coarsened exact matching (Iacus, King and Porro, 2012).

Each week, all users are stratified by their purchases, engagement and sends in the previous four weeks;
dormant and new users form separate strata. Each stratum is split further into cells by weekday and by
whether the user purchased earlier that week. Treated users, who first receive a campaign, are compared with
controls in the same cell who don't receive it around that time, on purchases from the send to the end of the
next week. Controls start at the same time: their send-day purchases are prorated by the fraction of the day left.

Control rows are never materialized: a campaign's control totals are the cell totals minus its exposed users'.
The estimate is observational. It adjusts for targeting on past activity but not for unobserved confounders,
and concurrent campaigns may each be credited with the same purchases.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.analytics.revenue import get_valid_sales
from reachmart.functions.clock import DAY, epoch_to_date, epoch_to_week_start
from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.operators.as_of import as_of_join
from reachmart.operators.skew import fits_broadcast
from reachmart.session import materialize_as_table
from reachmart.sources.feeds import (
    PURCHASES,
    SENDS,
    Feeds,
    Source,
    is_from_feed,
    read_feeds,
    feed_count_aggregates,
    union_feeds,
    union_all,
)

HISTORY_WEEKS = 4
OUTCOME_WEEKS = 2

_USER_CAMPAIGN_KEYS = ["user_id", "campaign_id"]
_CELL_KEYS = ["week", "weekday", "stratum", "has_bought"]
_WEEKDAYS = range(7)

# Radix for packing the binned covariates into one stratum id. The log2 bin of a long count is always below it.
_LEVELS = 64


def _weekday() -> Column:
    return F.dayofweek(epoch_to_date(F.col("time"))) - 1


def build_user_histories(feeds: Feeds) -> DataFrame:
    """Return one row per user with their ``first_week`` and an ``activity`` map from active week to event counts."""
    daily_purchases = F.array(
        *(
            F.count_if(is_from_feed(PURCHASES) & (_weekday() == day))
            for day in _WEEKDAYS
        )
    )
    counts = F.struct(
        "sends",
        "purchases",
        (F.col("impressions") + F.col("clicks") + F.col("behaviors")).alias(
            "engagement"
        ),
        F.when(F.col("purchases") > 0, F.col("daily")).alias("daily"),
    )
    activity = F.map_from_entries(F.collect_list(F.struct("week", counts)))
    return (
        union_feeds(feeds, "user_id", "time")
        .filter(all_not_null_with_valid_time("user_id"))
        .groupBy("user_id", epoch_to_week_start(F.col("time")).alias("week"))
        .agg(*feed_count_aggregates(feeds), daily_purchases.alias("daily"))
        .groupBy("user_id")
        .agg(F.min("week").alias("first_week"), activity.alias("activity"))
    )


def build_user_panel(user_weeks: DataFrame) -> DataFrame:
    """Replace each row's history with the user's ``stratum``, ``outcome`` and ``daily`` purchases for its ``week``.

    ``daily`` is null in a week without purchases.
    """
    history_lags = range(1, HISTORY_WEEKS + 1)

    def activity_at_lag(lag: int) -> Column:
        return F.col("activity")[F.date_sub("week", 7 * lag)]

    def sum_over_lags(metric: str, lags: range) -> Column:
        return sum(F.zeroifnull(activity_at_lag(lag)[metric]) for lag in lags)

    def log2_bin(metric: str, bin_width: int) -> Column:
        return F.ceil(F.log2(1 + sum_over_lags(metric, history_lags)) / bin_width)

    engaged_last_week = F.zeroifnull(activity_at_lag(1)["engagement"]) > 0
    is_new = F.col("first_week") >= F.col("week")
    covariates = [
        log2_bin("purchases", 1),
        log2_bin("engagement", 2),
        log2_bin("sends", 2),
        engaged_last_week,
        is_new,
    ]
    panel_columns = {
        "stratum": reduce(
            lambda acc, covariate: acc * _LEVELS + covariate.cast("long"), covariates
        ),
        "outcome": sum_over_lags("purchases", range(1 - OUTCOME_WEEKS, 1)),
        "daily": activity_at_lag(0)["daily"],
    }
    return user_weeks.withColumns(panel_columns).drop("first_week", "activity")


def build_exposures(sends: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the weeks in which a user is excluded from a campaign's control group, joined to the user's history.

    ``time`` is set only in the week of the first send. A repeat send after a gap of more than
    ``HISTORY_WEEKS`` counts as a new first send.
    """
    weekly_sends = (
        sends.groupBy(*_USER_CAMPAIGN_KEYS, "week")
        .agg(F.min("time").alias("time"))
        .repartition("user_id")
    )
    previous_week = F.lag("week").over(
        Window.partitionBy(*_USER_CAMPAIGN_KEYS).orderBy("week")
    )
    # A send covers each week whose outcome or history window contains it, except those the previous send covers.
    week_offsets = F.sequence(
        F.greatest(F.lit(1 - OUTCOME_WEEKS), HISTORY_WEEKS + 1 - F.col("gap")),
        F.lit(HISTORY_WEEKS),
    )
    return (
        weekly_sends.withColumn(
            "gap", (F.datediff("week", previous_week) / 7).cast("int")
        )
        # Force a sort-merge join: histories take far more memory than their stored size, so a broadcast is unsafe.
        .join(histories.hint("merge"), "user_id")
        .withColumn("age", F.explode(week_offsets))
        .withColumns(
            {
                "week": F.date_add("week", F.col("age") * 7),
                "time": F.when(F.col("age") == 0, F.col("time")),
            }
        )
        .drop("gap", "age")
    )


def _weekday_columns() -> dict[str, Column]:
    """Return a panel row's ``has_bought`` flag and its ``today`` and ``later`` purchases, relative to ``weekday``."""
    daily_purchases = F.col("daily")
    weekday = F.col("weekday")
    earlier_purchases = sum(
        F.zeroifnull(F.when(weekday > day, daily_purchases[day])) for day in _WEEKDAYS
    )
    same_day_purchases = F.zeroifnull(daily_purchases[weekday])
    return {
        "has_bought": earlier_purchases > 0,
        "today": same_day_purchases,
        "later": F.col("outcome") - earlier_purchases - same_day_purchases,
    }


def _count_distinct_panel_rows(panel: DataFrame, *keys: str) -> DataFrame:
    """Group identical panel rows and count the ``users`` in each group."""
    return panel.groupBy(*keys, "week", "stratum", "outcome", "daily").agg(
        F.count("*").alias("users")
    )


def _panel_aggregates() -> list[Column]:
    """Return aggregates for total ``users`` and for ``today`` and ``later`` purchases, weighted by user count."""
    purchase_totals = (
        F.sum(F.col("users") * F.col(name)).alias(name) for name in ("today", "later")
    )
    return [F.sum("users").alias("users"), *purchase_totals]


def _aggregate_cells(panel: DataFrame) -> DataFrame:
    """Aggregate all users per cell into the struct ``everyone``: totals and the sample variance of purchases."""
    # Decimal arithmetic avoids the catastrophic cancellation doubles suffer with large counts and a small variance.
    purchases = (F.col("today") + F.col("later")).cast("decimal(20, 0)")
    users = F.col("users")
    count = F.sum(users)
    total = F.sum(users * purchases)
    sum_of_squares = F.sum(users * purchases * purchases)
    variance = F.try_divide(
        (count * sum_of_squares - total * total).cast("double") / count, count - 1
    )
    daily_panel = (
        _count_distinct_panel_rows(panel)
        .withColumn("weekday", F.explode(F.lit(list(_WEEKDAYS))))
        .withColumns(_weekday_columns())
    )
    return daily_panel.groupBy(*_CELL_KEYS).agg(
        F.struct(*_panel_aggregates(), variance.alias("variance")).alias("everyone")
    )


def _aggregate_treated_cells(exposures: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum ``treated`` users, their post-send purchases and the remaining send-day fractions per campaign and cell."""
    day = F.floor(F.col("time") / DAY).alias("day")
    reverse_time_window = Window.partitionBy("user_id", "day").orderBy(F.desc("time"))
    purchases_per_second = sales.groupBy("user_id", day, "time").count()
    remaining_purchases = purchases_per_second.select(
        "user_id",
        "day",
        "time",
        F.sum("count").over(reverse_time_window).alias("purchases"),
    )
    first_sends = (
        exposures.filter(F.isnotnull("time"))
        .select("*", day, _weekday().alias("weekday"))
        .withColumns(_weekday_columns())
    )
    has_same_day_purchase = F.col("today") > 0
    same_day_buyers = as_of_join(
        first_sends.filter(has_same_day_purchase),
        remaining_purchases,
        ["user_id", "day"],
        forward=True,
    )
    return (
        union_all([same_day_buyers, first_sends.filter(~has_same_day_purchase)])
        .groupBy("campaign_id", *_CELL_KEYS)
        .agg(
            F.count("*").alias("treated"),
            F.sum(F.zeroifnull("match.purchases") + F.col("later")).alias("observed"),
            (F.sum(DAY - F.col("time") % DAY) / DAY).alias("days_left"),
        )
    )


def _with_exposed_totals(cells: DataFrame, exposures: DataFrame) -> DataFrame:
    """Add ``exposed`` user totals to each campaign's cells. Exposures are shuffled per stratum, not per weekday."""
    weekday_columns = _weekday_columns()
    return (
        cells.join(
            _count_distinct_panel_rows(exposures, "campaign_id"),
            ["campaign_id", "week", "stratum"],
        )
        .filter(F.col("has_bought") == weekday_columns["has_bought"])
        .withColumns({name: weekday_columns[name] for name in ("today", "later")})
        .groupBy(*cells.columns)
        .agg(F.struct(*_panel_aggregates()).alias("exposed"))
    )


def estimate_uplift(feeds: Feeds) -> DataFrame:
    """Return the observed, expected (from controls) and incremental purchases of each campaign's matched recipients.

    Recipients are unmatched only if their cell has no controls. Refunds and redelivered duplicates are excluded.
    """
    sales = get_valid_sales(feeds[PURCHASES])
    sends = (
        feeds[SENDS]
        .filter(all_not_null_with_valid_time(*_USER_CAMPAIGN_KEYS))
        .select(
            *_USER_CAMPAIGN_KEYS,
            "time",
            epoch_to_week_start(F.col("time")).alias("week"),
        )
    )
    campaign_weeks = materialize_as_table(
        sends.select("campaign_id", "week").distinct()
    )
    weeks = [
        week
        for (week,) in campaign_weeks.select(F.col("week").cast("string"))
        .distinct()
        .collect()
    ]
    histories = materialize_as_table(build_user_histories({**feeds, PURCHASES: sales}))
    panel = build_user_panel(
        histories.withColumn("week", F.explode(F.lit(weeks).cast("array<date>")))
    )
    exposures = build_exposures(sends, histories)
    # A campaign has cells only in weeks with sends. Prune its other weeks early if a broadcast join avoids a shuffle.
    if fits_broadcast(campaign_weeks):
        exposures = exposures.join(
            F.broadcast(campaign_weeks), campaign_weeks.columns, "left_semi"
        )
    exposures = materialize_as_table(build_user_panel(exposures))
    cells = _with_exposed_totals(
        _aggregate_treated_cells(exposures, sales), exposures
    ).join(_aggregate_cells(panel), _CELL_KEYS)
    controls, control_purchases_today, control_purchases_later = (
        F.col(f"everyone.{name}") - F.col(f"exposed.{name}")
        for name in ("users", "today", "later")
    )
    treated = F.col("treated")
    controls = F.nullifzero(controls)
    observed = F.sum(F.when(controls.isNotNull(), F.col("observed")))
    expected = F.sum(
        (
            F.col("days_left") * control_purchases_today
            + treated * control_purchases_later
        )
        / controls
    )
    return cells.groupBy("campaign_id").agg(
        F.sum(treated).alias("recipients"),
        F.sum(F.when(controls.isNotNull(), treated).otherwise(0)).alias(
            "matched_recipients"
        ),
        observed.alias("observed_purchases"),
        expected.alias("expected_purchases"),
        (observed - expected).alias("incremental_purchases"),
        F.sqrt(
            F.sum(treated * (1 + treated / controls) * F.col("everyone.variance"))
        ).alias("standard_error"),
    )


def campaign_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's incremental purchases against matched controls who didn't receive it."""
    return estimate_uplift(read_feeds(spark, source))
