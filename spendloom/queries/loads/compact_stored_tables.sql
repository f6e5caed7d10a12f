SELECT usage_start_date, count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost,
       count(DISTINCT date_trunc('month', ingest_date)) AS ingest_months, ceil(count(*) / 2000000)::BIGINT AS data_files
FROM {{loaded_items}}
GROUP BY usage_start_date
