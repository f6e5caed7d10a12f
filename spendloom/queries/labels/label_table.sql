SELECT pk, usage_start_date,
       arg_min(value, position) FILTER (key = 'application-name') AS label_application_name,
       arg_min(value, position) FILTER (key = 'cost-center-gl-account') AS label_cost_center_gl_account,
       arg_min(value, position) FILTER (key = 'creator-name') AS label_creator_name,
       arg_min(value, position) FILTER (key = 'data-classification') AS label_data_classification,
       arg_min(value, position) FILTER (key = 'data-domain') AS label_data_domain,
       arg_min(value, position) FILTER (key = 'data-regulation') AS label_data_regulation,
       arg_min(value, position) FILTER (key = 'environment-type') AS label_environment_type,
       arg_min(value, position) FILTER (key = 'job-type') AS label_job_type,
       arg_min(value, position) FILTER (key = 'reporting-tool') AS label_reporting_tool,
       arg_min(value, position) FILTER (key = 'team-name') AS label_team_name,
       arg_min(value, position) FILTER (key = 'k8s-namespace') AS label_k8s_namespace,
       arg_min(value, position) FILTER (key = 'k8s-workload-name') AS label_k8s_workload_name,
       arg_min(value, position) FILTER (key = 'k8s-workload-type') AS label_k8s_workload_type,
       arg_min(value, position) FILTER (key = 'k8s-label/app') AS label_k8s_label_app,
       arg_min(value, position) FILTER (key = 'k8s-namespace-labels/departmentCode')
           AS label_k8s_namespace_department_code,
       arg_min(value, position) FILTER (key = 'k8s-namespace-labels/tenant') AS label_k8s_namespace_tenant
FROM (SELECT * REPLACE (if(list = 'labels', key, NULL) AS key) FROM {{summary_entries}})
GROUP BY ALL
