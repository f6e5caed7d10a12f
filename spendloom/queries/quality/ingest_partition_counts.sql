SELECT ingest_date, count(*) AS line_items
FROM {{loaded_items}}
WHERE ingest_date >= DATE '2025-10-15' AND usage_start_date >= DATE '2025-10-15'
GROUP BY ALL
