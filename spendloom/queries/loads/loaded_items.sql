-- The line items of the closed ingest days.
SELECT * FROM {{dated_items}} WHERE ingest_date BETWEEN DATE '2024-08-01' AND DATE '2025-10-22'
