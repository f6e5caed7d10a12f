SELECT COLUMNS('lvl[3-6]'), count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost
FROM {{classified_usage}} WHERE csp_product_lvl2 = 'Storage' GROUP BY ALL
