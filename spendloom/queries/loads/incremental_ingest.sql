SELECT usage_start_date, count(*) AS rows_added, coalesce(sum(cost), 0) AS cost_added,
       (SELECT coalesce(max(process_id), 0) + 1 FROM batch_log) AS process_id,
       (sum(count(*)) OVER ())::BIGINT AS records_added, max(max(ingest_date)) OVER () AS max_source_date
FROM {{loaded_items}}
WHERE ingest_date > (FROM {{last_bookmark}})
GROUP BY usage_start_date
