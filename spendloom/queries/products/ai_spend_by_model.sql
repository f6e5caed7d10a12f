SELECT COLUMNS('lvl[3-4]'), count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost
FROM {{classified_usage}} WHERE csp_product_lvl2 = 'AI' GROUP BY ALL
