SELECT date_trunc('month', usage_start_date)::DATE AS usage_month, csp_product_lvl2,
       count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost
FROM {{classified_usage}}
GROUP BY ALL
