SELECT usage_start_date, count(DISTINCT pk) AS summary_rows, coalesce(sum(cost), 0) AS total_cost,
       total_cost + sum(all_credits) AS cost_after_credits
FROM {{keyed_items}}
GROUP BY usage_start_date
