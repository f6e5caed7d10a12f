-- Every line item with its usage day.
SELECT *, timezone('America/Los_Angeles', usage_start_time)::DATE AS usage_start_date
FROM billing_export
