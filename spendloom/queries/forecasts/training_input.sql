SELECT usage_start_date, project_id, project_name, total_net_cost
FROM {{project_daily_spend}} SEMI JOIN {{eligible_projects}} USING (project_id)
WHERE usage_start_date <= DATE '2025-10-21'
