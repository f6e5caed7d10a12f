-- The training input with one row per project and day.
SELECT project_id, usage_start_date, sum(total_net_cost) AS total_net_cost FROM {{training_input}} GROUP BY ALL
