-- The line items of queries that dashboards ran.
SELECT project.id AS project_id, resource.name AS job_id, labels[1].value AS data_source, cost,
       timezone('America/Los_Angeles', usage_start_time) AS local_time
FROM billing_export
WHERE service.description = 'BigQuery' AND contains(sku.description, 'Analysis')
  AND labels[1].key = 'looker_studio_datasource_id'
