SELECT d.project_id, usage_start_date, coalesce(absolute_delta_threshold, 150) AS delta_threshold,
       coalesce(absolute_percent_threshold, 0.05) AS percent_threshold, max_cost_threshold,
       s.project_id IS NOT NULL AS has_override
FROM {{project_days}} d
LEFT JOIN threshold_settings s
       ON s.project_id = d.project_id
      AND usage_start_date BETWEEN setting_start_date AND coalesce(setting_end_date, DATE 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY d.project_id, usage_start_date
    ORDER BY setting_creation_timestamp DESC, absolute_delta_threshold DESC NULLS LAST,
             absolute_percent_threshold DESC NULLS LAST, max_cost_threshold DESC NULLS LAST) = 1
