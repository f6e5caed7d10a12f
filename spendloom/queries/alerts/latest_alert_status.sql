SELECT project_id, usage_start_date, alert_log_timestamp, slack_alert_success, alert_suppressed, anomaly_id,
       most_likely_service, coalesce(slack_alert_success OR alert_suppressed, true) AS handled,
       count(*) OVER (PARTITION BY project_id, usage_start_date) AS log_rows
FROM alert_log
QUALIFY row_number() OVER (
    PARTITION BY project_id, usage_start_date
    ORDER BY alert_log_timestamp DESC, alert_suppressed DESC NULLS LAST, slack_alert_success DESC NULLS LAST,
             anomaly_id DESC NULLS LAST, most_likely_service DESC NULLS LAST) = 1
