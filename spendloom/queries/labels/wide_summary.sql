SELECT *
FROM {{daily_summary}}
JOIN {{label_table}} USING (pk, usage_start_date)
JOIN {{project_label_table}} USING (pk, usage_start_date)
JOIN {{system_label_table}} USING (pk, usage_start_date)
JOIN {{tag_table}} USING (pk, usage_start_date)
