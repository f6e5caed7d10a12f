WITH months AS (
    SELECT coalesce(nullif([e.value FOR e IN labels IF e.key = 'team-name'][1], ''),
                    nullif([e.value FOR e IN project.labels IF e.key = 'team-name'][1], ''), 'Unassigned') AS team,
           usage_month, sum(net_cost) AS total_net_cost
    FROM {{reported_items}}
    GROUP BY 1, 2
)
SELECT m.*, p.total_net_cost AS previous_net_cost, m.total_net_cost - p.total_net_cost AS net_cost_change
FROM months m LEFT JOIN months p ON p.team = m.team AND p.usage_month + INTERVAL 1 MONTH = m.usage_month
