SELECT pk, usage_start_date,
       arg_min(value, position) FILTER (key = 'compute.cloudapis.example/memory') AS memory,
       arg_min(value, position) FILTER (key = 'compute.cloudapis.example/cores') AS cores,
       arg_min(value, position) FILTER (key = 'compute.cloudapis.example/cores_milliscale_multiplier')
           AS cores_milliscale_multiplier,
       arg_min(value, position) FILTER (key = 'compute.cloudapis.example/machine_spec') AS machine_spec
FROM (SELECT * REPLACE (if(list = 'system_labels', key, NULL) AS key) FROM {{summary_entries}})
GROUP BY ALL
