-- Both profiles and all table sizes of one refresh.
SELECT 'send_profile' AS step, metric, value
FROM ${send_profile} UNPIVOT INCLUDE NULLS (value FOR metric IN (row_count, unique_user_count, unique_device_id))
UNION ALL
SELECT 'engagement_stats', metric, value
FROM ${user_mart_statistics}
UNPIVOT INCLUDE NULLS (value FOR metric IN (row_count, unique_user_count, user_max_clicks, user_min_clicks))
UNION ALL
SELECT 'table_rows', table_name, row_count FROM ${table_sizes}
