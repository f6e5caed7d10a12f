-- The outcomes of two separate runs: one over the waiting calls, one over the unalerted anomalies.
WITH requests AS (
    SELECT 'calls' AS run, call_id, NULL AS owner, project_id, anomaly_date FROM {{parse_alert_calls}}
    UNION ALL
    SELECT 'anomalies', NULL, owner, project_id, anomaly_date FROM {{unalerted_anomalies}}
), linked AS (
    SELECT *, coalesce(lag(anomaly_date) OVER timeline >= coalesce(logged_day, anomaly_date - 7), false)
                  AS follows_request
    FROM requests LEFT JOIN {{prior_log_entries}} USING (project_id, anomaly_date)
    WINDOW timeline AS (PARTITION BY run, project_id, service ORDER BY anomaly_date, call_id, owner)
)
SELECT run, call_id, project_id, anomaly_date, owner, service AS most_likely_service,
       last_value(if(follows_request, NULL, coalesce(logged_id, new_id)) IGNORE NULLS) OVER chain AS anomaly_id,
       CASE WHEN service IS NULL THEN 'error' WHEN follows_request OR logged_id IS NOT NULL THEN 'suppressed'
            ELSE 'sent' END AS status
FROM linked
WINDOW chain AS (PARTITION BY run, project_id, service ORDER BY anomaly_date, call_id, owner)
