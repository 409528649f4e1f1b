-- Seconds from the latest send to each click, summarised per campaign.
WITH events AS (SELECT feed, user_id, campaign_id, time FROM ${timed_user_rows}), delays AS (
    SELECT campaign_id, time - (
        SELECT max(time) FROM events
        WHERE feed = 'card_sends' AND user_id = click.user_id AND campaign_id = click.campaign_id AND time <= click.time
    ) AS delay
    FROM events AS click
    WHERE feed = 'card_clicks'
)
SELECT campaign_id,
       count(*) AS matched_clicks,
       list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_seconds,
       list(delay ORDER BY delay)[ceil(0.9 * count(*))::BIGINT] AS p90_seconds,
       avg(delay) AS mean_seconds
FROM delays
WHERE delay IS NOT NULL
GROUP BY campaign_id
