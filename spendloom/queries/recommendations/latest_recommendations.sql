SELECT cloud_entity_type, cloud_entity_id, name AS recommender_name, location, r.recommender,
       replace(recommender_subtype, '_', ' ') AS recommender_subtype, description, last_refresh_time,
       regexp_replace(string_split(description, '[Learn more]')[1],
                      '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS action,
       regexp_extract_all(recommendation_details, '"link": "([^"]*)"', 1)[1] AS link,
       coalesce(joined.project, '') AS project, ancestors.organization_id, priority, state,
       coalesce(joined.type, '') AS resource_type, coalesce(joined.name, '') AS resource_name,
       coalesce([pair[2] FOR pair IN [
           ['compute', 'Compute Engine'], ['cloudsql', 'Cloud SQL'], ['bigquery', 'BigQuery'],
           ['storage', 'Cloud Storage'], ['run', 'Cloud Run'], ['container', 'GKE'], ['iam', 'IAM'],
           ['cloudfunctions', 'Cloud Functions'], ['resourcemanager', 'Resource Manager']
       ] IF contains(r.recommender, 'provider.' || pair[1] || '.')][1], 'Other') AS service,
       recommendation_type, primary_impact.category AS impact_category,
       projection.cost.currency_code AS impact_currency_code, abs(projection.cost.units) AS impact_cost_unit,
       projection.cost.nanos AS impact_cost_nanos,
       projection.cost_in_local_currency.units AS impact_cost_local_currency_units,
       projection.cost_in_local_currency.nanos AS impact_cost_local_currency_nanos,
       projection.duration.seconds AS impact_duration_seconds, projection.duration.nanos AS impact_duration_nanos,
       projection.pricing_type_name, reliability.risk_types, reliability.details_json AS reliability_details_json
FROM (
    SELECT *, primary_impact.cost_projection AS projection, primary_impact.reliability_projection AS reliability,
           {project: list_aggregate([t.project FOR t IN targets], 'string_agg', ', '),
            type: list_aggregate([t.type FOR t IN targets], 'string_agg', ', '),
            name: list_aggregate([t.name FOR t IN targets], 'string_agg', ', ')} AS joined
    FROM {{current_recommendations}}
) r
JOIN {{recommendation_types}} t ON t.recommender IS NOT DISTINCT FROM r.recommender
