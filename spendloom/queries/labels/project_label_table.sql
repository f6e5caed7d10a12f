SELECT pk, usage_start_date,
       arg_min(value, position) FILTER (key = 'application-name') AS project_label_application_name,
       arg_min(value, position) FILTER (key = 'creation-date') AS project_label_creation_date,
       arg_min(value, position) FILTER (key = 'creator-name') AS project_label_creator_name,
       arg_min(value, position) FILTER (key = 'environment-type') AS project_label_environment_type,
       arg_min(value, position) FILTER (key = 'team-name') AS project_label_team_name,
       arg_min(value, position) FILTER (key = 'support-group-email') AS project_label_support_group_email,
       arg_min(value, position) FILTER (key = 'data-roles') AS project_label_data_roles
FROM (SELECT * REPLACE (if(list = 'project_labels', key, NULL) AS key) FROM {{summary_entries}})
GROUP BY ALL
