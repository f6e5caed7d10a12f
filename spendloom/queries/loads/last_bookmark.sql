-- The newest ingest day that a successful run has loaded.
SELECT greatest(max(max_source_date), DATE '2024-07-31') AS day FROM batch_log WHERE status = 'succeeded'
