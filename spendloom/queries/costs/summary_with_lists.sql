-- The summary, with the label lists of one line item of each row.
WITH credit_totals AS (
    SELECT pk, sum(c.amount) AS total_credits,
           sum(c.amount) FILTER (c.type = 'DISCOUNT') AS total_discount,
           sum(c.amount) FILTER (c.type = 'PROMOTION') AS total_promotion,
           sum(c.amount) FILTER (c.type = 'SUSTAINED_USAGE_DISCOUNT') AS total_sud,
           sum(c.amount) FILTER (c.type = 'COMMITTED_USAGE_DISCOUNT') AS total_rcud,
           sum(c.amount) FILTER (c.type = 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE') AS total_fcud_legacy,
           sum(c.amount) FILTER (c.type = 'FEE_UTILIZATION_OFFSET') AS total_fee_utilization_offset_credits,
           sum(c.amount) FILTER (c.type = 'FREE_TIER') AS total_free_tier,
           sum(c.amount) FILTER (c.type = 'RESELLER_MARGIN') AS total_reseller_margin,
           sum(c.amount) FILTER (c.type = 'SUBSCRIPTION_BENEFIT') AS total_subscription_benefit
    FROM (SELECT pk, unnest(credits) AS c FROM {{keyed_items}})
    GROUP BY pk
), item_totals AS (
    SELECT pk, dimensions,
           {total_cost: sum(cost), total_cost_at_list: sum(cost_at_list),
            total_cost_at_effective_price_default: sum(cost_at_effective_price_default),
            total_cost_at_list_consumption_model: sum(cost_at_list_consumption_model)} AS costs,
           {total_usage_amount: sum(usage.amount),
            total_usage_amount_in_pricing_units: sum(usage.amount_in_pricing_units)} AS amounts,
           first({labels: labels, system_labels: system_labels, tags: tags, project_labels: project.labels}) AS lists
    FROM {{keyed_items}}
    GROUP BY ALL
), joined AS (
    SELECT pk, dimensions, costs.*, credit_totals.* EXCLUDE pk, amounts.*, lists
    FROM item_totals LEFT JOIN credit_totals USING (pk)
)
SELECT pk, dimensions.*, coalesce(COLUMNS('^total_.*'), 0) AS '\0', lists FROM joined
