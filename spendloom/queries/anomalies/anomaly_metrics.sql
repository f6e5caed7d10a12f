SELECT * EXCLUDE (expected_cost, crossed, anomaly_direction),
       round(total_net_cost::DOUBLE - crossed, 6) AS absolute_distance_from_threshold,
       abs(absolute_distance_from_threshold / nullif(crossed, 0)) AS absolute_percent_from_threshold, anomaly_direction
FROM (
    SELECT *,
           CASE WHEN is_anomaly THEN if(total_net_cost::DOUBLE > upper_bound, 'Above', 'Below') END
               AS anomaly_direction,
           CASE anomaly_direction WHEN 'Above' THEN upper_bound WHEN 'Below' THEN lower_bound END AS crossed
    FROM {{baseline_anomaly_scores}}
)
