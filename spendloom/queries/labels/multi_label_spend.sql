SELECT date_trunc('month', usage_start_date)::DATE AS usage_month, project_label_team_name, label_application_name,
       label_environment_type, coalesce(label_k8s_namespace, tag_k8s_namespace) AS k8s_namespace, machine_spec,
       count(*) AS summary_rows, sum(total_cost) AS total_cost, sum(total_net_cost) AS total_net_cost
FROM {{wide_summary}} JOIN (SELECT pk, total_net_cost FROM {{reporting_view}}) USING (pk)
GROUP BY ALL
