SELECT * EXCLUDE (alert_log_alert_suppressed, alert_log_slack_alert_success, alert_log_timestamp)
FROM {{eligible_anomalies}}
WHERE alert_log_timestamp IS NULL OR NOT (alert_log_alert_suppressed OR alert_log_slack_alert_success)
