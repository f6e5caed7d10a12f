SELECT project_id, job_id, data_source, local_time::DATE AS usage_date, count(*) AS line_items
FROM {{dashboard_charges}} WHERE cost > 7 GROUP BY ALL
