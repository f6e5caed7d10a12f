SELECT label_key, sum(total_net_cost) AS total_net_cost FROM {{label_value_cost}} GROUP BY ALL
