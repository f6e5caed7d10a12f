SELECT *, row_number() OVER (ORDER BY total_net_cost DESC, label_key, label_value NULLS FIRST) AS cost_rank
FROM {{label_value_cost}}
QUALIFY cost_rank <= 1000
