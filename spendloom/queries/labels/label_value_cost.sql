-- Net cost per label key and value.
SELECT pair[1] AS label_key, pair[2] AS label_value, sum(net_cost) AS total_net_cost
FROM (
    SELECT net_cost, unnest(if(len(labels) > 0,
                               [[ifnull(e.key, 'No Label Key'), ifnull(e.value, 'No Label Value')] FOR e IN labels],
                               [['', NULL]])) AS pair
    FROM {{reported_items}}
)
GROUP BY ALL
