WITH amounts AS (
    SELECT billing_account_id, strftime(usage_start_date, '%Y%m') AS used, invoice_month AS invoiced,
           sum(total_cost + total_credits) AS amount
    FROM {{daily_summary}}
    GROUP BY ALL
), months AS (
    SELECT billing_account_id, used AS month FROM amounts UNION SELECT billing_account_id, invoiced FROM amounts
)
SELECT billing_account_id, month,
       coalesce(sum(amount) FILTER (used = month), 0) AS usage_total,
       coalesce(sum(amount) FILTER (used = month AND invoiced IS DISTINCT FROM month), 0) AS billed_elsewhere,
       coalesce(sum(amount) FILTER (invoiced IS NOT DISTINCT FROM month AND used IS DISTINCT FROM month), 0)
           AS brought_in,
       coalesce(sum(amount) FILTER (invoiced IS NOT DISTINCT FROM month), 0) AS invoice_total
FROM months JOIN amounts USING (billing_account_id)
GROUP BY billing_account_id, month
