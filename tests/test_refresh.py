"""Tests for the refresh job: reruns, failure handling, environments and sources."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reachmart.analytics.audiences import retargeting_audience
from reachmart.marts.campaigns import CAMPAIGN_MART, build_campaign_mart
from reachmart.marts.users import USER_MART, build_user_mart
from reachmart.plans.history import RUN_METRICS, RUN_TABLE_SIZES, run_metrics_history
from reachmart.plans.landing import land_feeds
from reachmart.plans.refresh import (
    UnscalableScoresError,
    campaign_mart_publish,
    count_rows,
    read_refresh_tables,
    rebuild_marts,
    refresh,
    refresh_and_export,
    user_mart_publish,
    user_mart_statistics,
    weekly_refresh,
)
from reachmart.plans.sampling import dev_user_sample, sample_users
from reachmart.sources.feeds import (
    ALL_FEEDS,
    BEHAVIORS,
    CLICKS,
    IMPRESSIONS,
    PURCHASES,
    SENDS,
    FeedSchemaError,
    read_feeds,
)
from reachmart.sources.tables import MissingTableError
from reachmart.sources.warehouse import LOCAL, PRODUCTION, Warehouse, open_environment
from tests.support import (
    make_feeds,
    assert_matches_definition,
    assert_same_rows,
    make_edge_case_rows,
    write_feed_files,
    get_final_plan,
    to_sorted_rows,
)


def snapshot_tables(environment) -> dict[str, list[tuple]]:
    return {
        name: to_sorted_rows(df)
        for name, df in read_refresh_tables(environment).items()
    }


def test_rerun_after_interruption_is_idempotent(
    spark, awkward_source, warehouse, environment, stop_at
):
    metrics = to_sorted_rows(
        weekly_refresh(spark, awkward_source, warehouse=warehouse, run_id="first")
    )
    snapshot = snapshot_tables(environment)
    with stop_at(warehouse, "user_clicks"):
        weekly_refresh(spark, awkward_source, warehouse=warehouse, run_id="first")
    assert (
        to_sorted_rows(
            weekly_refresh(spark, awkward_source, warehouse=warehouse, run_id="first")
        )
        == metrics
    )
    assert snapshot_tables(environment) == snapshot

    weekly_refresh(spark, awkward_source, warehouse=warehouse, run_id="second")
    for history_df in map(environment.processed.read, (RUN_METRICS, RUN_TABLE_SIZES)):
        assert to_sorted_rows(history_df.groupBy("run_id").count()) == [
            ("first", 7),
            ("second", 7),
        ]


def test_equal_scores_fail_run_and_preserve_previous_campaign_mart(
    spark, awkward_source, environment
):
    refresh(read_feeds(spark, awkward_source), environment, "good")
    published_rows = to_sorted_rows(environment.processed.read(CAMPAIGN_MART))
    per_user_events = [{"user_id": f"u{i}", "campaign_id": f"c{i}"} for i in range(10)]
    single_user_sends = [row | {"user_id": "u0"} for row in per_user_events]
    feeds = make_feeds(
        spark,
        {
            SENDS: single_user_sends,
            IMPRESSIONS: per_user_events,
            CLICKS: per_user_events,
            PURCHASES: per_user_events,
        },
    )
    with pytest.raises(UnscalableScoresError):
        refresh(feeds, environment, "bad")
    assert to_sorted_rows(environment.processed.read(CAMPAIGN_MART)) == published_rows
    expected_users = [(f"u{i}", None if i else 10, 1, 1, 1) for i in range(10)]
    assert_same_rows(environment.processed.read(USER_MART), expected_users)


def test_default_environment_does_not_modify_production(
    spark, awkward_source, warehouse, tmp_path
):
    def get_production_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.location).glob("prod_*/**/*")
        }

    weekly_refresh(spark, awkward_source, PRODUCTION, warehouse)
    mtimes_before = get_production_mtimes()
    weekly_refresh(
        spark,
        write_feed_files(tmp_path / "other", make_edge_case_rows(seed=2)),
        warehouse=warehouse,
    )
    assert mtimes_before and get_production_mtimes() == mtimes_before
    local_env, production_env = (
        open_environment(spark, name, warehouse) for name in (LOCAL, PRODUCTION)
    )
    assert snapshot_tables(local_env) != snapshot_tables(production_env)

    statistics_df = user_mart_statistics(
        spark, "a source that is not read", PRODUCTION, warehouse
    )
    assert_matches_definition(statistics_df, awkward_source, "user_mart_statistics")


@pytest.mark.parametrize(
    ("job", "mart"),
    [(user_mart_publish, USER_MART), (campaign_mart_publish, CAMPAIGN_MART)],
)
def test_publishes_mart_to_custom_namespaces(
    spark, awkward_source, warehouse, job, mart
):
    job(
        spark, awkward_source, warehouse=warehouse, raw="landing", processed="reporting"
    )
    assert {path.name for path in Path(warehouse.location).iterdir()} == {
        "landing",
        "reporting",
    }
    assert warehouse.namespace(spark, "landing").table("user_clicks").exists
    assert warehouse.namespace(spark, "reporting").table(mart).exists


def test_rejects_unknown_environment_before_writing(spark, awkward_source, warehouse):
    with pytest.raises(ValueError, match="staging"):
        weekly_refresh(spark, awkward_source, "staging", warehouse)
    assert not Path(warehouse.location).exists()


@pytest.mark.parametrize(
    ("feed", "column"), [(BEHAVIORS, "ad_id"), (SENDS, "device_id")]
)
def test_rejects_missing_column_before_writing(
    spark, awkward_source, warehouse, environment, feed, column
):
    feeds = read_feeds(spark, awkward_source)
    with pytest.raises(
        FeedSchemaError, match=f"{feed.name} lacks required columns: {column}"
    ):
        refresh({**feeds, feed: feeds[feed].drop(column)}, environment, "run")
    assert not Path(warehouse.location).exists()


def test_landing_preserves_source_column_types(spark, awkward_source, environment):
    clicks_df = (
        read_feeds(spark, awkward_source)[CLICKS]
        .drop("time")
        .withColumnRenamed("loaded_at", "Time")
    )
    assert (
        dict(land_feeds({CLICKS: clicks_df}, environment.raw)[CLICKS].dtypes)["time"]
        == "timestamp_ntz"
    )


def test_refreshes_catalog_tables_from_views_with_only_required_columns_in_uppercase(
    spark, awkward_source, tmp_path
):
    spark.sql("CREATE DATABASE IF NOT EXISTS platform")
    for feed in ALL_FEEDS:
        select_list = ", ".join(
            f"{name} AS {name.upper()}" for name in (*feed.raw_columns, "device_id")
        )
        parquet_source = f"parquet.`{awkward_source}/{feed.name}.parquet`"
        spark.sql(
            f"CREATE VIEW platform.{feed.name} AS SELECT {select_list} FROM {parquet_source}"
        )
    weekly_refresh(
        spark,
        "catalog:platform",
        PRODUCTION,
        Warehouse(str(tmp_path), catalog="spark_catalog"),
    )
    assert_matches_definition(
        spark.table("prod_raw.user_purchases"), awkward_source, "landed_purchases"
    )
    assert_matches_definition(
        spark.table("prod_processed.agg_user_events"), awkward_source, "user_mart"
    )
    assert_matches_definition(
        spark.table("prod_processed.campaign_popularity"),
        awkward_source,
        "campaign_mart",
    )


def test_backfill_after_refresh_returns_seven_rows_per_run_and_preserves_table_sizes(
    spark, awkward_source, warehouse, environment
):
    weekly_refresh(spark, awkward_source, warehouse=warehouse, run_id="2025-03-23")
    history_df = run_metrics_history(spark, awkward_source, warehouse=warehouse)
    assert_matches_definition(history_df, awkward_source, "metrics_by_run")
    assert environment.processed.read(RUN_TABLE_SIZES).count() == 7


def test_user_mart_statistics_does_not_write_to_provided_warehouse(
    spark, awkward_source, warehouse
):
    with pytest.raises(MissingTableError):
        user_mart_statistics(spark, awkward_source, PRODUCTION, warehouse)
    assert not Path(warehouse.location).exists()


def test_rebuilds_both_marts_from_sampled_raw_layer_without_modifying_it(
    spark, sample_source, warehouse, environment
):
    dev_user_sample(spark, sample_source, warehouse)
    raw_files = set(Path(environment.raw.location).rglob("*"))
    rebuild_marts(spark, warehouse)
    sampled_feeds = sample_users(read_feeds(spark, sample_source))
    assert_same_rows(
        environment.processed.read(USER_MART), build_user_mart(sampled_feeds)
    )
    assert_same_rows(
        environment.processed.read(CAMPAIGN_MART), build_campaign_mart(sampled_feeds)
    )
    assert set(Path(environment.raw.location).rglob("*")) == raw_files


def test_missing_raw_table_fails_rebuild_only_if_selected_marts_require_it(
    spark, awkward_source, warehouse, environment
):
    land_feeds(
        read_feeds(spark, awkward_source, (IMPRESSIONS, CLICKS)), environment.raw
    )
    with pytest.raises(MissingTableError, match="user_purchases, user_sends"):
        rebuild_marts(spark, warehouse)
    assert not Path(environment.processed.location).exists()
    campaign_mart_df = rebuild_marts(spark, warehouse, marts=[CAMPAIGN_MART])
    assert_matches_definition(
        campaign_mart_df.drop("table_name"), awkward_source, "campaign_mart"
    )


def test_external_readers_see_only_last_successful_export(
    spark, awkward_source, empty_source, warehouse, environment, tmp_path
):
    refresh_and_export(
        spark,
        write_feed_files(tmp_path / "other", make_edge_case_rows(seed=2)),
        warehouse=warehouse,
    )
    row_counts_df = refresh_and_export(spark, awkward_source, warehouse=warehouse)
    assert_matches_definition(row_counts_df, awkward_source, "table_sizes")
    snapshot = snapshot_tables(environment)
    with pytest.raises(UnscalableScoresError):
        refresh_and_export(spark, empty_source, warehouse=warehouse)
    failing_df = spark.range(1).filter("assert_true(id > 0, 'made-up failure') IS NULL")
    with pytest.raises(Exception, match="made-up failure"):
        environment.exports.replace(
            {USER_MART: spark.range(1), CAMPAIGN_MART: failing_df}
        )
    assert {
        name: to_sorted_rows(pq.read_table(f"{warehouse.location}/dev_exports/{name}"))
        for name in snapshot
    } == snapshot


def test_export_counts_use_aggregate_pushdown_without_changing_session_conf(
    spark, awkward_source, warehouse, monkeypatch
):
    query_plans, original_conf = [], spark.conf.getAll

    def count_rows_spy(*args, **kwargs):
        query_plans.append(get_final_plan(row_counts_df := count_rows(*args, **kwargs)))
        return row_counts_df

    monkeypatch.setattr("reachmart.plans.refresh.count_rows", count_rows_spy)
    row_counts_df = refresh_and_export(spark, awkward_source, warehouse=warehouse)
    assert [plan.count("PushedAggregation: [COUNT(*)]") for plan in query_plans] == [7]
    assert row_counts_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_export_counts_include_duplicates_null_rows_and_empty_feeds_and_stay_valid_after_next_run(
    spark, awkward_source, tmp_path, setting
):
    events = [
        {"user_id": user, "campaign_id": campaign}
        for user, campaign in [("ann", "a"), ("", "a"), ("ann", "")]
    ]
    for _ in range(2):
        source = write_feed_files(
            tmp_path / "feeds",
            {IMPRESSIONS: [*events, {}], CLICKS: events, PURCHASES: [{}]},
        )
    warehouse = Warehouse(str(tmp_path / "a warehouse [1]"))
    setting("spark.sql.files.maxPartitionBytes", "1000")
    row_counts_df = refresh_and_export(spark, source, warehouse=warehouse)
    refresh_and_export(spark, awkward_source, warehouse=warehouse)
    expected_raw_counts = {
        "user_sends": 0,
        "user_impressions": 8,
        "user_clicks": 6,
        "user_purchases": 2,
        "user_behaviors": 0,
    }
    assert dict(row_counts_df.collect()) == expected_raw_counts | {
        USER_MART: 4,
        CAMPAIGN_MART: 2,
    }


def test_audience_export_overwrites_previous_export(spark, sample_source, warehouse):
    for _ in range(2):
        retargeting_audience(spark, sample_source, warehouse=warehouse)
    export_df = spark.read.parquet(
        f"{warehouse.location}/dev_exports/retargeting_export"
    )
    assert_matches_definition(export_df, sample_source, "unmoved_viewers")
