WITH savings AS (
    SELECT [t.project FOR t IN targets IF t.project IS NOT NULL][1] AS project_id, count(*) AS recommendations,
           sum(-projection.cost.units)::BIGINT AS monthly_savings
    FROM (SELECT *, primary_impact.cost_projection AS projection FROM {{current_recommendations}})
    WHERE state = 'ACTIVE' AND primary_impact.category = 'COST' AND projection.cost.currency_code = 'USD'
      AND projection.duration.seconds = 2592000 AND projection.cost.units < 0
    GROUP BY 1
), recent AS (
    SELECT project_id, sum(total_net_cost) AS cost
    FROM {{project_daily_spend}}
    WHERE usage_start_date BETWEEN DATE '2025-09-23' AND DATE '2025-10-22'
    GROUP BY ALL
)
SELECT savings.*, coalesce(cost, 0) AS net_cost_30_days,
       if(cost > 0, monthly_savings / cost::DOUBLE, NULL) AS savings_share
FROM savings LEFT JOIN recent USING (project_id)
WHERE project_id IS NOT NULL
