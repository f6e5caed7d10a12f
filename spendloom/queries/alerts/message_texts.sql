-- The alert messages' columns other than the JSON message itself.
WITH units AS (
    -- Cents and tenths of a percent; a half goes towards zero exactly when the unit below it is even.
    SELECT *, [if(abs(x) % 2 = 0.5, trunc(x), round(x))::BIGINT FOR x IN [
        ifnull(actual_cost, 0) * 100, ifnull(absolute_distance_from_threshold, 0) * 100,
        ifnull(absolute_percent_from_threshold, 0) * 1000]] AS counts,
           [format('${}{:,}.{:02d}', if(n < 0, '-', ''), abs(n) // 100, abs(n) % 100) FOR n IN counts] AS dollars
    FROM alert_log
    WHERE NOT alert_suppressed
), names AS (
    SELECT project.id AS project_id, usage_start_date, max(project.name) AS name FROM {{reported_items}} GROUP BY ALL
)
SELECT alert_log_timestamp, project_id, usage_start_date, anomaly_id,
       'Cost Anomaly Detected in ' || coalesce(name, 'N/A') AS title, dollars[1] AS cost_text,
       format('{} ({}%)', dollars[2], (counts[3] * 0.1)::VARCHAR) AS increase_text,
       coalesce(replace(nullif(ai_recommendation, ''), '<br>', chr(10)), 'No recommendation was generated.') AS advice
FROM units LEFT JOIN names USING (project_id, usage_start_date)
