WITH items AS (
    SELECT row_number() OVER () AS item, ingest_date, to_json(billing_export) AS line FROM billing_export
), filled AS (
    SELECT ingest_date, regexp_replace(node.fullkey, '^\$\.|\[\d+\]|"', '', 'g') AS field, count(DISTINCT item) AS n
    FROM items, json_tree(line) AS node
    WHERE node.type NOT IN ('NULL', 'OBJECT', 'ARRAY')
    GROUP BY ALL
), days AS (
    SELECT ingest_date, count(*) AS line_items, row_number() OVER (ORDER BY ingest_date) AS delivery
    FROM items
    GROUP BY ingest_date
), runs AS (
    SELECT *, delivery - row_number() OVER (PARTITION BY field ORDER BY delivery) AS run
    FROM filled JOIN days USING (ingest_date)
    WHERE field <> 'ingest_date'
)
SELECT field, min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date,
       sum(line_items)::BIGINT AS line_items, sum(n)::BIGINT AS filled_items,
       min(delivery) > 1 AS appeared, max(delivery) < (SELECT count(*) FROM days) AS vanished
FROM runs
GROUP BY field, run
