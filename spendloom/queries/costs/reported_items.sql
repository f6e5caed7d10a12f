-- The line items that reports count, with their month, credit sums and net cost.
SELECT *,
       date_trunc('month', usage_start_date)::DATE AS usage_month,
       coalesce(list_sum([c.amount FOR c IN credits]), 0) AS all_credits,
       coalesce(list_sum([c.amount FOR c IN credits IF c.type = 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE']), 0) AS fcud,
       coalesce(list_sum([c.amount FOR c IN credits IF c.type = 'PROMOTION']), 0) AS promotion,
       CASE WHEN service.description <> 'Invoice' THEN coalesce(cost, 0) + fcud - promotion ELSE 0 END AS net_cost
FROM {{loaded_items}}
WHERE usage_start_date >= DATE '2024-08-01'
