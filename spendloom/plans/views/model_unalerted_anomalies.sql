WITH increases AS (
    SELECT day,
           max(struct(setting_creation_timestamp, absolute_delta_threshold, absolute_percent_threshold,
                      max_cost_threshold)) AS newest
    FROM (SELECT struct(*) AS day FROM {model_anomaly_metrics})
    LEFT JOIN {threshold_settings}
           ON project_id = day.project_id
          AND day.usage_start_date BETWEEN setting_start_date AND coalesce(setting_end_date, day.usage_start_date)
    WHERE day.anomaly_direction = 'Above'
      AND day.usage_start_date BETWEEN date_sub({today}, {alerts.lookback_days}) AND date_add({today}, 1)
    GROUP BY day
), significant AS (
    SELECT day.*
    FROM increases
    WHERE day.absolute_distance_from_threshold > coalesce(newest.absolute_delta_threshold, {alerts.delta_threshold})
      AND day.absolute_percent_from_threshold >= coalesce(newest.absolute_percent_threshold, {alerts.percent_threshold})
      AND coalesce(day.total_net_cost > newest.max_cost_threshold, true)
), handled AS (
    SELECT project_id, usage_start_date
    FROM {alert_log}
    WHERE usage_start_date >= date_sub({today}, {alerts.lookback_days})
      -- A numbered load without outcomes is what a stopped run left behind.
      AND (load_id NOT RLIKE '-[0-9]+$' OR load_id IN (SELECT load_id FROM {alert_outcomes}))
    GROUP BY project_id, usage_start_date
    HAVING max_by(coalesce(alert_suppressed OR slack_alert_success, true),
                  struct(alert_log_timestamp, alert_suppressed, slack_alert_success))
)
SELECT DISTINCT project_id, project_name, usage_start_date AS anomaly_date, absolute_distance_from_threshold,
       absolute_percent_from_threshold, total_net_cost, anomaly_direction, upper_bound AS forecast_upper_bound,
       lower_bound AS forecast_lower_bound, coalesce(owner, {unknown_owner}) AS owner,
       {recipient} AS slack_recipient_list
FROM significant
LEFT ANTI JOIN handled USING (project_id, usage_start_date)
LEFT JOIN {project_owners} USING (project_id)
