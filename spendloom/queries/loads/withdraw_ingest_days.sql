SELECT usage_start_date, count(*) FILTER (NOT stays) AS rows_withdrawn,
       count(DISTINCT pk) FILTER (stays) AS summary_rows, coalesce(sum(cost) FILTER (stays), 0) AS total_cost,
       NOT bool_or(stays) AS day_removed
FROM (SELECT *, ingest_date < DATE '2025-10-20' AS stays FROM {{keyed_items}})
GROUP BY ALL
HAVING rows_withdrawn > 0
