-- The newest snapshot's latest row per resource list and subtype.
SELECT * FROM {{newest_recommendations}}
WHERE len(target_resources) > 0
QUALIFY row_number() OVER (
    PARTITION BY target_resources, recommender_subtype
    ORDER BY last_refresh_time DESC, name DESC, cloud_entity_type DESC, cloud_entity_id DESC, location DESC,
             recommender DESC, description DESC, priority DESC, state DESC, recommendation_details DESC,
             ancestors DESC, primary_impact DESC) = 1
