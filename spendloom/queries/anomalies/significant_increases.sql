-- The anomalies of any date that lie above their band and pass their thresholds.
SELECT m.*
FROM {{anomaly_metrics}} m JOIN {{effective_thresholds}} USING (project_id, usage_start_date)
WHERE anomaly_direction = 'Above' AND absolute_distance_from_threshold > delta_threshold
  AND absolute_percent_from_threshold >= percent_threshold AND coalesce(total_net_cost > max_cost_threshold, true)
