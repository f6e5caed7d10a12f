-- The service with the largest rise, for every project and date that has one.
SELECT project_id, anomaly_date, service_description,
       cost_target_date - least(*COLUMNS('_ago$')) AS greatest_absolute_increase
FROM {{all_service_offsets}}
QUALIFY row_number() OVER (
    PARTITION BY project_id, anomaly_date ORDER BY greatest_absolute_increase DESC, service_description) = 1
