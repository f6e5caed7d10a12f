SELECT label_key, count(*) AS summary_rows
FROM (
    SELECT unnest(if(len(lists.labels) > 0, [ifnull(e.key, 'No Label Key') FOR e IN lists.labels], [''])) AS label_key
    FROM {{summary_with_lists}}
)
GROUP BY ALL
