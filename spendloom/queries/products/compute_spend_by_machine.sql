SELECT COLUMNS('lvl[3-7]'), count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost
FROM {{classified_usage}} WHERE csp_product_lvl2 = 'Compute' GROUP BY ALL
