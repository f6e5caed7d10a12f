-- The log rows of the handled calls, without their advice.
WITH calls AS (
    SELECT *, [if(abs(x) % 0.0002 = 0.00005, trunc(x, 4), round(x, 4))::DECIMAL(38, 9) FOR x IN [
        forecast_upper_bound, total_net_cost, absolute_distance_from_threshold, absolute_percent_from_threshold
    ]::VARCHAR[]::DECIMAL(38, 20)[]] AS amounts
    FROM {{parse_alert_calls}}
)
SELECT TIMESTAMPTZ '2025-10-23 12:00:00+00' AS alert_log_timestamp, h.project_id, h.anomaly_date AS usage_start_date,
       owner, slack_recipient_list, false AS email_alert_success, status = 'sent' AS slack_alert_success,
       status = 'suppressed' AS alert_suppressed, amounts[1] AS expected_spend, amounts[2] AS actual_cost,
       amounts[3] AS absolute_distance_from_threshold, amounts[4] AS absolute_percent_from_threshold,
       anomaly_id, most_likely_service
FROM {{handle_alert_calls}} h JOIN calls USING (call_id)
WHERE status <> 'error'
