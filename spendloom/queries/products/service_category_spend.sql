SELECT service.description AS service_description, category, coalesce(sum(cost), 0) AS total_cost
FROM {{reported_items}} LEFT JOIN {{service_categories}} listed ON listed.service_description = service.description
GROUP BY 1, 2
