"""Registry of jobs by name. Each job takes a SparkSession as its first argument and returns a DataFrame."""

from reachmart.analytics.activity import (
    cohort_retention,
    rolling_active_users,
    user_mart_coverage,
)
from reachmart.analytics.attribution import (
    campaign_revenue,
    last_click_attribution,
    linear_attribution,
)
from reachmart.analytics.audiences import (
    campaign_audience_overlap,
    retargeting_audience,
    send_cap_breaches,
)
from reachmart.analytics.baskets import basket_rules
from reachmart.analytics.holdouts import holdout_lift
from reachmart.analytics.identity import (
    campaign_popularity_by_identity,
    identity_clusters,
)
from reachmart.analytics.journeys import (
    checkout_abandonment,
    custom_event_transitions,
    user_sessions,
)
from reachmart.analytics.markov import markov_attribution
from reachmart.analytics.performance import campaign_daily_performance, engagement_cube
from reachmart.analytics.rankings import card_popularity, weekly_top_campaigns
from reachmart.analytics.response import (
    campaign_click_latency,
    campaign_funnel,
    card_click_test,
    frequency_response,
)
from reachmart.analytics.revenue import buyer_value_scores, product_revenue
from reachmart.estimates.profiles import (
    approx_engagement_quantiles,
    approx_feed_profile,
    approx_heavy_keys,
)
from reachmart.estimates.reach import approx_campaign_popularity, approx_reach_rollup
from reachmart.estimates.similarity import approx_similar_audiences
from reachmart.marts.campaigns import campaign_popularity, campaign_score_bounds
from reachmart.marts.profiles import send_profile
from reachmart.marts.users import user_engagement
from reachmart.models.clicks import click_prediction
from reachmart.models.forecast import campaign_reach_forecast
from reachmart.models.propensity import purchase_propensity
from reachmart.models.recommendations import campaign_recommendations
from reachmart.models.segments import user_segments
from reachmart.models.send_hours import best_send_hour
from reachmart.models.uplift import campaign_uplift
from reachmart.plans.audit import audit_environment, diff_environments
from reachmart.plans.compaction import compact_raw_layer
from reachmart.plans.erasure import erase_deleted_accounts, user_erasure
from reachmart.plans.history import (
    campaign_mart_backfill,
    run_metrics_history,
    user_mart_versions,
)
from reachmart.plans.incremental import incremental_refresh
from reachmart.plans.landing import land_card_feeds, land_custom_events, land_purchases
from reachmart.plans.refresh import (
    campaign_mart_publish,
    rebuild_marts,
    refresh_and_export,
    user_mart_publish,
    user_mart_statistics,
    weekly_refresh,
)
from reachmart.plans.rehearsals import (
    campaign_mart_upsert,
    mart_environment_diff,
    mart_reconciliation,
    raw_layer_incremental_load,
    refresh_two_environments,
    user_mart_upsert,
)
from reachmart.plans.sampling import dev_user_sample
from reachmart.plans.typed_events import custom_events_typed
from reachmart.quality.deliveries import feed_volume_alerts, late_arrival_report
from reachmart.quality.profiles import feed_column_profile, property_key_profile
from reachmart.quality.redeliveries import card_events_deduplicate
from reachmart.quality.tracking import click_bursts, orphan_card_events
from reachmart.quality.validation import feed_validation
from reachmart.streaming.landing import stream_deduplicate_purchases, stream_land_feeds
from reachmart.streaming.marts import (
    stream_campaign_mart,
    stream_send_profile,
    stream_user_mart,
)
from reachmart.streaming.timelines import (
    stream_campaign_hourly,
    stream_impression_outcomes,
    stream_user_sessions,
)

JOBS = {
    job.__name__: job
    for job in (
        weekly_refresh,
        user_mart_publish,
        campaign_mart_publish,
        user_mart_statistics,
        send_profile,
        user_engagement,
        campaign_popularity,
        campaign_score_bounds,
        land_card_feeds,
        land_purchases,
        land_custom_events,
        run_metrics_history,
        campaign_mart_backfill,
        user_mart_versions,
        incremental_refresh,
        refresh_two_environments,
        raw_layer_incremental_load,
        user_mart_upsert,
        campaign_mart_upsert,
        mart_reconciliation,
        mart_environment_diff,
        user_erasure,
        dev_user_sample,
        card_events_deduplicate,
        feed_validation,
        feed_column_profile,
        property_key_profile,
        late_arrival_report,
        feed_volume_alerts,
        orphan_card_events,
        click_bursts,
        card_popularity,
        weekly_top_campaigns,
        campaign_daily_performance,
        engagement_cube,
        campaign_funnel,
        campaign_click_latency,
        frequency_response,
        card_click_test,
        campaign_audience_overlap,
        retargeting_audience,
        send_cap_breaches,
        user_mart_coverage,
        rolling_active_users,
        cohort_retention,
        user_sessions,
        custom_event_transitions,
        checkout_abandonment,
        product_revenue,
        buyer_value_scores,
        last_click_attribution,
        campaign_revenue,
        linear_attribution,
        markov_attribution,
        identity_clusters,
        campaign_popularity_by_identity,
        stream_land_feeds,
        stream_deduplicate_purchases,
        stream_user_mart,
        stream_campaign_mart,
        stream_send_profile,
        stream_campaign_hourly,
        stream_impression_outcomes,
        stream_user_sessions,
        approx_feed_profile,
        approx_engagement_quantiles,
        approx_heavy_keys,
        approx_campaign_popularity,
        approx_reach_rollup,
        approx_similar_audiences,
        purchase_propensity,
        click_prediction,
        campaign_recommendations,
        user_segments,
        campaign_reach_forecast,
        campaign_uplift,
        holdout_lift,
        best_send_hour,
        basket_rules,
        custom_events_typed,
        refresh_and_export,
        # These jobs operate on existing warehouse tables.
        audit_environment,
        diff_environments,
        erase_deleted_accounts,
        rebuild_marts,
        compact_raw_layer,
    )
}
