WITH project_days AS (
    SELECT project_id, usage_start_date, max(project_name) AS project_name, sum(total_net_cost) AS total_net_cost
    FROM {project_daily_spend}
    WHERE project_id IS NOT NULL
    GROUP BY project_id, usage_start_date
), scored AS (
    SELECT *,
           CASE WHEN double(total_net_cost) > upper_bound THEN 'Above'
                WHEN double(total_net_cost) < lower_bound THEN 'Below' END AS anomaly_direction,
           CASE anomaly_direction WHEN 'Above' THEN upper_bound WHEN 'Below' THEN lower_bound END AS crossed
    FROM project_days LEFT JOIN {modelled_days} USING (project_id, usage_start_date)
)
SELECT project_id, usage_start_date, project_name, total_net_cost, lower_bound, upper_bound,
       double(total_net_cost) NOT BETWEEN lower_bound AND upper_bound AS is_anomaly,
       round(double(total_net_cost) - crossed, 6) AS absolute_distance_from_threshold,
       abs(try_divide(absolute_distance_from_threshold, crossed)) AS absolute_percent_from_threshold,
       anomaly_direction
FROM scored
