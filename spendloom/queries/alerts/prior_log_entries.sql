-- For every project and date: its likely service, and the latest handled log entry of the week up to it.
SELECT t.project_id, anomaly_date, service_description AS service, s.usage_start_date AS logged_day,
       s.anomaly_id AS logged_id, concat_ws('~', t.project_id, anomaly_date, service_description) AS new_id
FROM {{likely_services}} t
LEFT JOIN (FROM {{latest_alert_status}} WHERE handled) s
       ON s.project_id = t.project_id AND s.most_likely_service = service_description
      AND anomaly_date - s.usage_start_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY t.project_id, anomaly_date ORDER BY s.usage_start_date DESC) = 1
