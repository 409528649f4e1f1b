-- Both profiles, recomputed for each weekly run from the rows that it saw.
WITH seen AS (SELECT * FROM ${rows_seen_by_run}), clicks AS (
    SELECT run, count(*) AS clicks FROM seen WHERE feed = 'card_clicks' GROUP BY run, user_id
), metrics (run, step, metric, value) AS (
    SELECT run, 'send_profile', 'row_count', count(*) FILTER (feed = 'card_sends') FROM seen GROUP BY run
    UNION ALL
    SELECT run, 'send_profile', 'unique_user_count', count(DISTINCT user_id) FILTER (feed = 'card_sends')
    FROM seen GROUP BY run
    UNION ALL
    SELECT run, 'send_profile', 'unique_device_id', count(DISTINCT device_id) FILTER (feed = 'card_sends')
    FROM seen GROUP BY run
    UNION ALL
    SELECT run, 'engagement_stats', 'unique_user_count', count(DISTINCT user_id) FROM seen GROUP BY run
    UNION ALL
    SELECT run, 'engagement_stats', 'row_count', count(DISTINCT user_id) + count(DISTINCT feed) FILTER (user_id IS NULL)
    FROM seen GROUP BY run
    UNION ALL
    SELECT run, 'engagement_stats', unnest(['user_max_clicks', 'user_min_clicks']), unnest([max(clicks), min(clicks)])
    FROM (SELECT DISTINCT run FROM seen) LEFT JOIN clicks USING (run) GROUP BY run
)
SELECT run::VARCHAR AS run_id, step, metric, value FROM metrics
