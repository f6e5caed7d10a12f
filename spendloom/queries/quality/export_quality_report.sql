SELECT ingest_date, count(*) AS line_items,
       count(*) - count(usage_start_time) AS null_usage_time,
       count(*) - count(project.id) AS null_project,
       count(*) - count(service.description) AS null_service,
       count(*) - count(cost) AS null_cost,
       count(*) FILTER (cost < 0) AS negative_cost,
       count(*) FILTER (len([c FOR c IN credits IF ifnull(c.type, '') NOT IN (
           'DISCOUNT', 'PROMOTION', 'SUSTAINED_USAGE_DISCOUNT', 'COMMITTED_USAGE_DISCOUNT',
           'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE', 'FEE_UTILIZATION_OFFSET', 'FREE_TIER', 'RESELLER_MARGIN',
           'SUBSCRIPTION_BENEFIT')]) > 0) AS unknown_credit_rows,
       count(*) - count(DISTINCT item) AS repeated_rows,
       count(*) FILTER (ingest_date - usage_start_date > 3) AS late_rows,
       max(ingest_date - usage_start_date) AS max_lag_days
FROM {{dated_items}} item
GROUP BY ingest_date
