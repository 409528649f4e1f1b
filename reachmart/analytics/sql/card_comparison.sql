-- A z-test of each card's click share against the other cards of its campaign.
WITH single_card_viewers AS (
    SELECT campaign_id, user_id, any_value(content_card_id) AS content_card_id
    FROM card_impressions
    WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY campaign_id, user_id
    HAVING count(DISTINCT card_impressions.content_card_id) = 1
), cards AS (
    SELECT campaign_id, content_card_id, count(*) AS viewers, count(clicked) AS clickers
    FROM single_card_viewers
    LEFT JOIN (SELECT DISTINCT campaign_id, user_id, content_card_id, true AS clicked FROM card_clicks)
    USING (campaign_id, user_id, content_card_id)
    GROUP BY ALL
), shares AS (
    SELECT *, clickers / viewers AS p,
           nullif(sum(viewers) OVER campaign - viewers, 0) AS m,
           sum(clickers) OVER campaign - clickers AS other_clickers,
           sum(clickers) OVER campaign / sum(viewers) OVER campaign AS r
    FROM cards
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id, content_card_id, viewers, clickers, p AS click_share,
       CASE WHEN r NOT IN (0, 1)
            THEN (p - other_clickers / m) / sqrt(r * (1 - r) * (1 / viewers + 1 / m))
       END AS z_score
FROM shares
