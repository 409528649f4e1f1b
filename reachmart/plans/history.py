"""Historical metrics, campaign mart snapshots and versioned user counts for past weekly refreshes.

There is one run for every Sunday that ends a week with loads, and it includes the rows loaded before
it. Runs are not replayed. Each row is assigned to the first run that includes it, and the weekly
increments are summed cumulatively, so backfilling any number of runs costs about as much as one.
"""

from calendar import SUNDAY
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmart.functions.clock import load_date, next_refresh_date
from reachmart.functions.identifiers import all_not_null
from reachmart.marts.campaigns import (
    REACH_COLUMNS,
    get_campaign_interactions,
    count_reach,
    score,
)
from reachmart.marts.profiles import SEND_PROFILE_STEP, USER_MART_STEP
from reachmart.marts.users import COUNT_COLUMNS
from reachmart.sources.feeds import (
    CLICKS,
    REACH_FEEDS,
    SENDS,
    USER_MART_FEEDS,
    Feeds,
    Source,
    is_from_feed,
    pick,
    read_feeds,
    union_feeds,
    union_all,
)
from reachmart.sources.tables import Partitioning, Table
from reachmart.sources.warehouse import LOCAL, Namespace, Warehouse, open_environment

RUN_METRICS = "run_metrics"
RUN_TABLE_SIZES = "run_table_sizes"
CAMPAIGN_SNAPSHOTS = "campaign_popularity_snapshots"
USER_VERSIONS = "agg_user_events_versions"


def list_past_run_dates(feeds: Feeds) -> list[str]:
    """Return the Sundays, as ISO dates, that end a week in which any feed had a load."""
    run_dates_df = (
        union_feeds(feeds, next_refresh_date(load_date()).alias("run"))
        .select("run")
        .dropna()
        .distinct()
    )
    return sorted(
        run for (run,) in run_dates_df.select(F.col("run").cast("string")).collect()
    )


def _first_visible_run(runs: Sequence[str]) -> Column:
    """Return the first run date that includes a row. Rows with a null load time are included in every run."""
    return F.coalesce(
        next_refresh_date(load_date()), F.lit(min(runs, default=None)).cast("date")
    ).alias("valid_from")


def _explode_runs(runs: Sequence[str]) -> Column:
    """Explode a row into one per run, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

    def is_in_validity_period(run: Column) -> Column:
        return (run >= F.col("valid_from")) & (
            F.isnull("valid_to") | (run < F.col("valid_to"))
        )

    return F.explode(
        F.filter(F.lit(list(runs)).cast("array<date>"), is_in_validity_period)
    )


def _cumulative_totals(
    increments_df: DataFrame, key: str, count_columns: Sequence[str]
) -> DataFrame:
    """Convert increments, one row per key and week, into running totals that are valid until ``valid_to``."""
    window = Window.partitionBy(key).orderBy("valid_from")
    totals = [F.sum(column).over(window).alias(column) for column in count_columns]
    return increments_df.select(
        key, *totals, "valid_from", F.lead("valid_from").over(window).alias("valid_to")
    )


def _first_seen(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("valid_from").alias("valid_from"))


def user_versions(feeds: Feeds, runs: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of counts per non-null user, with a version for each run that changed them."""
    events_df = union_feeds(
        pick(feeds, USER_MART_FEEDS), "user_id", _first_visible_run(runs)
    ).filter(all_not_null("user_id", "valid_from"))
    count_exprs = [
        F.sum(F.when(is_from_feed(feed), 1)).alias(feed.count_column)
        for feed in USER_MART_FEEDS
    ]
    return _cumulative_totals(
        events_df.groupBy("user_id", "valid_from").agg(*count_exprs),
        "user_id",
        COUNT_COLUMNS,
    )


def campaign_snapshots(feeds: Feeds, runs: Sequence[str]) -> DataFrame:
    """Build a snapshot of the campaign mart as of each run."""
    audience_df = _first_seen(
        get_campaign_interactions(feeds, _first_visible_run(runs)),
        "campaign_id",
        "user_id",
        "clicked",
    )
    totals_df = _cumulative_totals(
        count_reach(audience_df, ["campaign_id", "valid_from"]),
        "campaign_id",
        REACH_COLUMNS,
    )
    return score(
        totals_df.select(
            _explode_runs(runs).alias("run_date"), "campaign_id", *REACH_COLUMNS
        ),
        within=["run_date"],
    )


def metrics_by_run(feeds: Feeds, runs: Sequence[str]) -> DataFrame:
    """Compute the send and user mart profiles as of each run, as ``run_id, step, metric, value`` rows."""
    events_df = union_feeds(
        pick(feeds, USER_MART_FEEDS), "user_id", _first_visible_run(runs)
    )
    sends_df = feeds[SENDS].select("user_id", "device_id", _first_visible_run(runs))
    weekly_clicks_df = (
        feeds[CLICKS]
        .groupBy("user_id", _first_visible_run(runs))
        .agg(F.count("*").alias("most_clicks"))
    )
    one = F.lit(1)
    has_user_id = all_not_null("user_id").cast("int")
    metric_inputs_df = union_all(
        [
            sends_df.withColumn("send_rows", one),
            _first_seen(sends_df, "user_id").withColumn("send_users", has_user_id),
            _first_seen(sends_df, "device_id").withColumn(
                "send_devices", all_not_null("device_id").cast("int")
            ),
            _first_seen(
                events_df,
                "user_id",
                F.when(F.isnull("user_id"), F.col("feed")).alias("feed"),
            ).withColumns({"mart_rows": one, "mart_users": has_user_id}),
            _cumulative_totals(weekly_clicks_df, "user_id", ["most_clicks"]).withColumn(
                "fewest_clicks", F.col("most_clicks")
            ),
        ]
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    metric_specs = (
        (SEND_PROFILE_STEP, "row_count", sum_or_zero, "send_rows"),
        (SEND_PROFILE_STEP, "unique_user_count", sum_or_zero, "send_users"),
        (SEND_PROFILE_STEP, "unique_device_id", sum_or_zero, "send_devices"),
        (USER_MART_STEP, "row_count", sum_or_zero, "mart_rows"),
        (USER_MART_STEP, "unique_user_count", sum_or_zero, "mart_users"),
        (USER_MART_STEP, "user_max_clicks", F.max, "most_clicks"),
        (USER_MART_STEP, "user_min_clicks", F.min, "fewest_clicks"),
    )
    agg_exprs = [
        agg_func(column).alias(column) for _, _, agg_func, column in metric_specs
    ]
    by_period_df = metric_inputs_df.groupBy("valid_from", "valid_to").agg(*agg_exprs)
    by_run_df = (
        by_period_df.withColumn("run", _explode_runs(runs))
        .groupBy("run")
        .agg(*agg_exprs)
    )
    metric_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(metric).alias("metric"),
            F.col(column).alias("value"),
        )
        for step, metric, _, column in metric_specs
    ]
    return by_run_df.select(
        F.col("run").cast("string").alias("run_id"), F.inline(F.array(*metric_structs))
    )


def record_metrics(
    metrics_df: DataFrame,
    run_ids: Sequence[str],
    processed: Namespace,
    table_name: str = RUN_METRICS,
) -> Table:
    """Overwrite the metrics partitions for ``run_ids``, leaving all other runs unchanged."""
    history_table = processed.table(table_name, Partitioning("run", F.col("run_id")))
    return history_table.replace_partitions(
        run_ids, metrics_df.select("run_id", "step", "metric", "value")
    )


def run_metrics_history(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Backfill the send and user mart profiles for past runs (all by default) and return the stored history."""
    processed = open_environment(spark, environment, warehouse).processed
    feeds = read_feeds(spark, source, USER_MART_FEEDS)
    runs = _validate_run_dates(runs) or list_past_run_dates(feeds)
    return record_metrics(metrics_by_run(feeds, runs), runs, processed).read()


def campaign_mart_backfill(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Backfill campaign mart snapshots for past runs (all by default) and return every stored snapshot."""
    processed = open_environment(spark, environment, warehouse).processed
    feeds = read_feeds(spark, source, REACH_FEEDS)
    runs = _validate_run_dates(runs) or list_past_run_dates(feeds)
    snapshots_table = processed.table(
        CAMPAIGN_SNAPSHOTS, Partitioning("run", F.col("run_date"))
    )
    return snapshots_table.replace_partitions(
        runs, campaign_snapshots(feeds, runs)
    ).read()


def user_mart_versions(
    spark: SparkSession,
    source: Source,
    environment: str = LOCAL,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the version history of each user's counts, which overwriting the mart would lose."""
    processed = open_environment(spark, environment, warehouse).processed
    feeds = read_feeds(spark, source, USER_MART_FEEDS)
    return (
        processed.table(USER_VERSIONS)
        .replace(user_versions(feeds, list_past_run_dates(feeds)))
        .read()
    )


def _validate_run_dates(runs: Sequence[str]) -> list[str]:
    run_dates = sorted({date.fromisoformat(run) for run in runs})
    if any(run_date.weekday() != SUNDAY for run_date in run_dates):
        raise ValueError(f"Refreshes run on Sundays, but got {', '.join(runs)}")
    return [run_date.isoformat() for run_date in run_dates]
