-- The classified line items that reports count.
SELECT * FROM {{classified_items}} WHERE ingest_date <= DATE '2025-10-22' AND usage_start_date >= DATE '2024-08-01'
