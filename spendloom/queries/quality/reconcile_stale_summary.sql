SELECT usage_start_date, sum(coalesce(cost, 0)) AS export_cost, sum(coalesce(cost, 0)) FILTER (loaded) AS summary_cost,
       sum(fcud) AS export_fcud, sum(fcud) FILTER (loaded) AS summary_fcud,
       CASE WHEN summary_cost IS NULL THEN 'missing'
            WHEN export_cost = summary_cost AND export_fcud = summary_fcud THEN 'match'
            ELSE 'differs' END AS status
FROM (SELECT *, ingest_date <= (FROM {{last_bookmark}}) AS loaded FROM {{reported_items}})
WHERE service.description <> 'Invoice'
GROUP BY usage_start_date
