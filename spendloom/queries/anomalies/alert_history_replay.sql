WITH marked AS (
    SELECT *, coalesce(anomaly_date - lag(anomaly_date) OVER timeline > 7, true) AS opens
    FROM (SELECT *, usage_start_date AS anomaly_date FROM {{significant_increases}})
    JOIN {{likely_services}} USING (project_id, anomaly_date)
    WINDOW timeline AS (PARTITION BY project_id, service_description ORDER BY anomaly_date)
), grouped AS (
    SELECT *, max(anomaly_date) FILTER (opens)
                  OVER (PARTITION BY project_id, service_description ORDER BY anomaly_date) AS first_day
    FROM marked
)
SELECT project_id, service_description AS most_likely_service, first_day, max(anomaly_date) AS last_day,
       concat_ws('~', project_id, first_day, service_description) AS anomaly_id, count(*) AS anomalies,
       sum(absolute_distance_from_threshold) AS total_overspend
FROM grouped
GROUP BY project_id, service_description, first_day
