SELECT pk, usage_start_date,
       arg_min(value, position) FILTER (key IN ('dataflow-job-id', 'dataflow_job_id')) AS tag_dataflow_job_id,
       arg_min(value, position) FILTER (key = 'dataflow-instance-type') AS tag_dataflow_instance_type,
       arg_min(value, position) FILTER (key IN ('cluster-namespace', 'k8s-namespace')) AS tag_k8s_namespace,
       arg_min(value, position) FILTER (key = 'dataflow_job_name') AS tag_dataflow_job_name,
       arg_min(value, position) FILTER (key = 'it_enable_auto_delete') AS tag_enable_auto_delete,
       arg_min(value, position) FILTER (key = 'k8s-cluster-location') AS tag_k8s_cluster_location,
       arg_min(value, position) FILTER (key = 'cluster-node') AS tag_cluster_node
FROM (SELECT * REPLACE (if(list = 'tags', key, NULL) AS key) FROM {{summary_entries}})
GROUP BY ALL
