WITH objects AS (
    SELECT call_id, if(json_valid(payload), payload, NULL)::JSON AS body FROM alert_calls
), fields AS (
    SELECT *,
           [if(json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(body ->> name AS DOUBLE), NULL)
            FOR name IN ['absolute_distance_from_threshold', 'absolute_percent_from_threshold', 'total_net_cost',
                         'forecast_upper_bound', 'forecast_lower_bound']] AS numbers,
           [if(json_type(body, name) = 'ARRAY',
               coalesce(array_to_string(try_cast(json_extract(body, name) AS VARCHAR[]), ','), ''), body ->> name)
            FOR name IN ['owner', 'slack_recipient_list']] AS lists
    FROM objects
    WHERE json_type(body) = 'OBJECT'
)
SELECT call_id, coalesce(body ->> 'project_id', 'unknown') AS project_id,
       coalesce(body ->> 'project_name', 'N/A') AS project_name,
       try_cast(regexp_extract(body ->> 'anomaly_date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS anomaly_date,
       numbers[1] AS absolute_distance_from_threshold, numbers[2] AS absolute_percent_from_threshold,
       numbers[3] AS total_net_cost, body ->> 'anomaly_direction' AS anomaly_direction,
       numbers[4] AS forecast_upper_bound, numbers[5] AS forecast_lower_bound,
       coalesce(lists[1], 'default@example.com') AS owner,
       coalesce(lists[2], '#default-channel') AS slack_recipient_list
FROM fields
