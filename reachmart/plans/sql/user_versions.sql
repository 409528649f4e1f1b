-- Each user's counts at every weekly run that changed them.
WITH snapshots AS (
    SELECT user_id, run,
           nullif(count(*) FILTER (feed = 'card_sends'), 0) AS number_sends,
           nullif(count(*) FILTER (feed = 'card_impressions'), 0) AS number_impressions,
           nullif(count(*) FILTER (feed = 'card_clicks'), 0) AS number_clicks,
           nullif(count(*) FILTER (feed = 'purchase_events'), 0) AS number_purchases
    FROM ${rows_seen_by_run}
    WHERE user_id IS NOT NULL
    GROUP BY user_id, run
    QUALIFY count(*) IS DISTINCT FROM lag(count(*)) OVER (PARTITION BY user_id ORDER BY run)
)
SELECT * EXCLUDE (run), run AS valid_from, lead(run) OVER (PARTITION BY user_id ORDER BY run) AS valid_to
FROM snapshots
