SELECT usage_start_date, coalesce(sum(cost), 0) AS export_cost,
       coalesce(sum(cost) FILTER (NOT loaded), 0) AS awaiting_load,
       0::DECIMAL(38, 6) AS not_stored, 0::DECIMAL(38, 6) AS not_summarized,
       coalesce(sum(cost) FILTER (loaded), 0) AS summary_cost, if(bool_and(loaded), 'none', 'refresh') AS next_step
FROM (SELECT *, ingest_date <= (FROM {{last_bookmark}}) AS loaded FROM {{reported_items}})
GROUP BY usage_start_date
