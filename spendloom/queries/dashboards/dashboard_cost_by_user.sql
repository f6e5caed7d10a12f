SELECT c.project_id, data_source, user_email, count(DISTINCT c.job_id) AS jobs, count(*) AS line_items,
       count(*) FILTER (j.job_id IS NULL) AS unmatched_items, coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(cost) FILTER (cost > 7), 0) AS expensive_cost
FROM {{dashboard_charges}} c LEFT JOIN query_jobs j ON j.project_id = c.project_id AND j.job_id = c.job_id
GROUP BY ALL
