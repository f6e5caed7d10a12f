WITH days AS (
    SELECT usage_start_date, sum(COLUMNS('^total_.*')) AS '\0'
    FROM {{daily_summary}}
    GROUP BY usage_start_date
)
SELECT usage_start_date, total_cost + total_fcud_legacy AS total_net_cost, total_cost, total_credits,
       list_sum([*COLUMNS('^total_[^cu].*')]) AS add_all_credit_types, COLUMNS('^total_[^cu].*')
FROM days
