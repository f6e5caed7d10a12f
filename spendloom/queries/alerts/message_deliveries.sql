-- What the receipts say about the latest message of each project-day, and whether a failed one is due for a retry.
WITH latest AS (
    FROM alert_log
    QUALIFY alert_log_timestamp = max(alert_log_timestamp) OVER (PARTITION BY project_id, usage_start_date)
), messages AS (
    FROM latest WHERE slack_alert_success AND NOT alert_suppressed
    QUALIFY row_number() OVER (PARTITION BY project_id, usage_start_date ORDER BY anomaly_id DESC NULLS LAST) = 1
)
SELECT project_id, usage_start_date, anomaly_id,
       CASE bool_or(delivered) WHEN true THEN 'delivered' WHEN false THEN 'failed' ELSE 'unconfirmed' END AS delivery,
       delivery = 'failed' AND bool_or(anomaly_date IS NOT NULL) AS retried
FROM messages
LEFT JOIN delivery_receipts USING (anomaly_id, alert_log_timestamp)
LEFT JOIN (SELECT project_id, anomaly_date, anomaly_date AS usage_start_date FROM {{eligible_anomalies}})
    USING (project_id, usage_start_date)
GROUP BY project_id, usage_start_date, anomaly_id
