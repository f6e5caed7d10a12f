SELECT usage_start_date, billing_account_id, count(*) AS line_items, coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(len(labels)), 0)::BIGINT AS label_entries, coalesce(sum(len(credits)), 0)::BIGINT AS credit_entries
FROM {{loaded_items}}
GROUP BY ALL
