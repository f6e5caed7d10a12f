WITH items AS (
    SELECT *, project.id AS project_id, service.description AS service_description,
           ingest_date <= (FROM {{last_bookmark}}) AS loaded
    FROM {{reported_items}}
), credit_figures(type, figure) AS (
    VALUES ('DISCOUNT', 'total_discount'), ('PROMOTION', 'total_promotion'),
           ('SUSTAINED_USAGE_DISCOUNT', 'total_sud'), ('COMMITTED_USAGE_DISCOUNT', 'total_rcud'),
           ('COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE', 'total_fcud_legacy'),
           ('FEE_UTILIZATION_OFFSET', 'total_fee_utilization_offset_credits'), ('FREE_TIER', 'total_free_tier'),
           ('RESELLER_MARGIN', 'total_reseller_margin'), ('SUBSCRIPTION_BENEFIT', 'total_subscription_benefit')
), item_figures AS (
    SELECT usage_start_date, project_id, service_description, loaded, 1 AS line_items, cost AS total_cost,
           cost_at_list AS total_cost_at_list, cost_at_effective_price_default AS total_cost_at_effective_price_default,
           cost_at_list_consumption_model AS total_cost_at_list_consumption_model, all_credits AS total_credits,
           usage.amount AS total_usage_amount, usage.amount_in_pricing_units AS total_usage_amount_in_pricing_units
    FROM items
), amounts AS (
    FROM (UNPIVOT item_figures ON COLUMNS('^(line_items|total_.*)$') INTO NAME figure VALUE amount)
    UNION ALL BY NAME
    SELECT usage_start_date, project_id, service_description, loaded, figure, credit.amount AS amount
    FROM (SELECT *, unnest(credits) AS credit FROM items) JOIN credit_figures ON credit.type = credit_figures.type
)
SELECT usage_start_date, project_id, service_description, figure, coalesce(sum(amount), 0) AS expected,
       coalesce(sum(amount) FILTER (loaded), 0) AS stored, expected - stored AS difference
FROM amounts
GROUP BY usage_start_date, project_id, service_description, figure
HAVING difference <> 0
