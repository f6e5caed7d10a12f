WITH dated AS (
    SELECT 'usage_detail' AS table_name, count(*) AS row_count,
           min(usage_start_date) AS first_day, max(usage_start_date) AS last_day
    FROM {{loaded_items}}
    UNION ALL
    SELECT unnest(['daily_summary', 'label_table', 'project_label_table', 'system_label_table', 'tag_table',
                   'wide_summary']),
           count(*), min(usage_start_date), max(usage_start_date)
    FROM {{daily_summary}}
    UNION ALL
    SELECT 'project_daily_spend', count(*), min(usage_start_date), max(usage_start_date) FROM {{project_daily_spend}}
)
SELECT * FROM dated
UNION ALL SELECT 'product_taxonomy', count(*), NULL, NULL FROM {{product_taxonomy}}
UNION ALL SELECT 'latest_recommendations', count(*), NULL, NULL FROM {{current_recommendations}}
