SELECT *
FROM {{daily_summary}}
JOIN (SELECT pk, sum(net_cost) AS total_net_cost FROM {{keyed_items}} GROUP BY pk) USING (pk)
