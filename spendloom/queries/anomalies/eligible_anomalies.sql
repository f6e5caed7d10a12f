SELECT DISTINCT project_id, project_name, usage_start_date AS anomaly_date, absolute_distance_from_threshold,
       absolute_percent_from_threshold, total_net_cost, anomaly_direction, upper_bound AS forecast_upper_bound,
       lower_bound AS forecast_lower_bound, coalesce(owner, 'Owner Unknown') AS owner,
       'cost-alerts' AS slack_recipient_list, alert_suppressed AS alert_log_alert_suppressed,
       slack_alert_success AS alert_log_slack_alert_success, alert_log_timestamp
FROM {{significant_increases}}
LEFT JOIN project_owners USING (project_id)
LEFT JOIN {{latest_alert_status}} USING (project_id, usage_start_date)
WHERE usage_start_date BETWEEN DATE '2025-09-25' AND DATE '2025-10-24'
