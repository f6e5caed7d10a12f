WITH newest AS (
    SELECT * FROM recommendations_export
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY ancestors.organization_id)
)
SELECT ancestors.organization_id, ingest_date AS snapshot_date, name AS recommender_name, recommender_subtype,
       last_refresh_time, priority, state, len(target_resources) AS target_count
FROM newest
WHERE len(target_resources) > 0
QUALIFY row_number() OVER (
    PARTITION BY ancestors.organization_id, target_resources, recommender_subtype
    ORDER BY last_refresh_time DESC, name DESC, cloud_entity_type DESC, cloud_entity_id DESC, location DESC,
             recommender DESC, description DESC, priority DESC, state DESC) = 1
