WITH placed AS (
    SELECT *, list_distinct([a.resource_name FOR a IN project.ancestors]) AS names FROM {{reported_items}}
)
SELECT resource_name, usage_month, sum(net_cost) AS total_net_cost, count(*) AS line_items,
       count(DISTINCT project.id) AS projects
FROM (SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS resource_name FROM placed)
GROUP BY ALL
