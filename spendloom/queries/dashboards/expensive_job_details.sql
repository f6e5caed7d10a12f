SELECT * FROM query_jobs SEMI JOIN {{expensive_jobs}} USING (project_id, job_id)
