WITH prices AS (
    SELECT *, coalesce(cost, 0) AS paid, coalesce(cost_at_effective_price_default, paid) AS by_default,
           coalesce(cost_at_list, by_default) AS listed
    FROM {{reported_items}}
    WHERE service.description <> 'Invoice'
)
SELECT billing_account_id, service.description AS service_description, usage_month, sum(listed) AS list_cost,
       sum(listed - by_default) AS negotiated_savings, sum(by_default - paid) AS consumption_model_savings,
       -sum(all_credits) AS credit_savings, sum(paid + all_credits) AS effective_cost,
       if(list_cost > 0, (negotiated_savings + consumption_model_savings + credit_savings) / list_cost, NULL)
           AS savings_share
FROM prices
GROUP BY billing_account_id, service.description, usage_month
