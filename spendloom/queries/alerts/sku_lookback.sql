-- Each day's cost of a SKU, once for every later day that is compared with it.
SELECT * EXCLUDE usage_start_date, usage_start_date + days_ago AS anomaly_date
FROM (
    SELECT coalesce(project.id, 'No Project ID') AS project_id, usage_start_date,
           coalesce(service.description, 'No Service Description') AS service_description,
           sku.description AS sku_description, sum(coalesce(cost, 0) + fcud) AS cost,
           unnest([0, 1, 2, 3, 4, 7, 14, 21, 30]) AS days_ago
    FROM {{reported_items}}
    GROUP BY 1, 2, 3, 4
)
