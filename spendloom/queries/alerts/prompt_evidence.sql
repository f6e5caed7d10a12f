-- The explanation prompts' columns other than the prompt itself.
SELECT call_id, anomaly_id, service_history, sku_history
FROM {{handle_alert_calls}} JOIN {{cost_histories}} USING (project_id, anomaly_date)
WHERE status = 'sent'
