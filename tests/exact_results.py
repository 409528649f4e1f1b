"""Map each job with an exact result to the reference SQL definition that its output must match."""

DEFINITIONS = {
    "weekly_refresh": "refresh_metrics",
    "user_mart_publish": "user_mart",
    "campaign_mart_publish": "campaign_mart",
    "user_mart_statistics": "user_mart_statistics",
    "send_profile": "send_profile",
    "user_engagement": "user_mart",
    "campaign_popularity": "campaign_mart",
    "campaign_score_bounds": "campaign_score_bounds",
    "land_card_feeds": "landed_card_feeds",
    "land_purchases": "landed_purchases",
    "land_custom_events": "landed_custom_events",
    "run_metrics_history": "metrics_by_run",
    "campaign_mart_backfill": "campaign_snapshots",
    "user_mart_versions": "user_versions",
    "incremental_refresh": "table_sizes",
    "refresh_two_environments": "table_sizes_by_environment",
    "raw_layer_incremental_load": "raw_rows_by_event_day",
    "user_mart_upsert": "user_mart_changes",
    "campaign_mart_upsert": "campaign_mart_changes",
    "mart_reconciliation": "mart_lag",
    "mart_environment_diff": "counts_inflated_by_redeliveries",
    "user_erasure": "table_sizes_around_erasure",
    "card_events_deduplicate": "first_card_deliveries",
    "feed_validation": "quarantine",
    "feed_column_profile": "text_column_profile",
    "property_key_profile": "property_types",
    "late_arrival_report": "lateness",
    "feed_volume_alerts": "volume_alerts",
    "orphan_card_events": "orphans",
    "click_bursts": "click_bursts",
    "card_popularity": "card_popularity",
    "weekly_top_campaigns": "weekly_chart",
    "campaign_daily_performance": "daily_performance",
    "engagement_cube": "reach_cube",
    "campaign_funnel": "funnel",
    "campaign_click_latency": "click_latency",
    "frequency_response": "response_by_frequency",
    "card_click_test": "card_comparison",
    "campaign_audience_overlap": "audience_overlap",
    "retargeting_audience": "unmoved_viewers",
    "send_cap_breaches": "cap_breaches",
    "user_mart_coverage": "feed_coverage",
    "rolling_active_users": "rolling_actives",
    "cohort_retention": "retention",
    "user_sessions": "sessions",
    "custom_event_transitions": "event_transitions",
    "checkout_abandonment": "checkout_outcomes",
    "product_revenue": "revenue_by_product",
    "buyer_value_scores": "buyer_grades",
    "last_click_attribution": "last_click_credit",
    "campaign_revenue": "revenue_by_last_click",
    "linear_attribution": "shared_credit",
    "identity_clusters": "identity_clusters",
    "campaign_popularity_by_identity": "popularity_by_identity",
    "stream_land_feeds": "raw_layer",
    "stream_deduplicate_purchases": "first_purchase_deliveries",
    "stream_user_mart": "user_mart",
    "stream_campaign_mart": "campaign_mart",
    "stream_send_profile": "send_profile",
    "stream_campaign_hourly": "campaign_hourly",
    "stream_impression_outcomes": "impression_outcomes",
    "stream_user_sessions": "app_sessions",
    "basket_rules": "product_rules",
    "custom_events_typed": "typed_events",
}
