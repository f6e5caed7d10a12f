SELECT COLUMNS('lvl[2-5]'), count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost
FROM {{classified_usage}} WHERE csp_product_lvl2 IN ('Databases', 'Serverless') GROUP BY ALL
