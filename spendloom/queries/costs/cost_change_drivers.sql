WITH items AS (
    SELECT {project_id: project.id, service_description: service.description, sku: sku.id, unit: usage.pricing_unit}
               AS item,
           usage_month, coalesce(sum(cost), 0) AS c, coalesce(sum(usage.amount_in_pricing_units), 0) AS q
    FROM {{reported_items}}
    GROUP BY ALL
), compared AS (
    -- In whole millionths, because a division of decimals would be done in doubles.
    SELECT *, ((q - q0) * 1000000)::HUGEINT * (c0 * 1000000)::HUGEINT AS dividend, (q0 * 1000000)::HUGEINT AS divisor
    FROM items
    FULL JOIN (SELECT item, (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, c AS c0, q AS q0 FROM items)
        USING (item, usage_month)
)
SELECT item.project_id, item.service_description, usage_month, coalesce(sum(c0), 0) AS previous_cost,
       coalesce(sum(c) FILTER (c0 IS NULL), 0) AS started_cost, coalesce(sum(c0) FILTER (c IS NULL), 0) AS stopped_cost,
       coalesce(sum(if(q0 > 0, ((2 * dividend + sign(dividend) * divisor) // (2 * divisor))::DECIMAL(30, 0) * 0.000001,
                       c - c0)), 0) AS usage_effect,
       coalesce(sum(c - c0), 0) - usage_effect AS price_effect, coalesce(sum(c), 0) AS total_cost
FROM compared
WHERE usage_month BETWEEN DATE '2024-09-01' AND DATE '2025-10-01'
GROUP BY item.project_id, item.service_description, usage_month
