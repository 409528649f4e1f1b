-- Rows per feed and load day, against the mean of the seven days before.
WITH loads AS (
    SELECT feed, loaded_at::DATE AS load_date, count(*) AS loaded FROM ${feed_rows} GROUP BY ALL
), calendar AS (
    SELECT feed, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date,
           min(load_date) AS first_date
    FROM loads GROUP BY feed
), compared AS (
    SELECT feed, load_date, coalesce(loaded, 0) AS row_count,
           CASE WHEN load_date >= first_date + 7 THEN avg(coalesce(loaded, 0)) OVER week_before END AS baseline
    FROM calendar LEFT JOIN loads USING (feed, load_date)
    WINDOW week_before AS (PARTITION BY feed ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' END AS alert
FROM compared
