WITH added AS (
    SELECT pk, usage_start_date,
           arg_min(value, position) FILTER (list = 'labels' AND key = 'team-name') AS label_team_name,
           arg_min(value, position) FILTER (list = 'labels' AND key = 'deploy-id') AS label_deploy_id,
           arg_min(value, position) FILTER (list = 'project_labels' AND key = 'team-name') AS project_label_team_name,
           arg_min(value, position) FILTER (list = 'tags' AND key IN ('cluster-namespace', 'k8s-namespace'))
               AS tag_k8s_namespace
    FROM {{summary_entries}}
    GROUP BY ALL
)
SELECT column_name, label_value, count(*) AS summary_rows, sum(total_cost) AS total_cost,
       min(usage_start_date) AS first_day, max(usage_start_date) AS last_day
FROM (FROM added UNPIVOT INCLUDE NULLS (label_value FOR column_name IN (
    label_team_name, label_deploy_id, project_label_team_name, tag_k8s_namespace)))
JOIN {{daily_summary}} USING (pk, usage_start_date)
GROUP BY ALL
