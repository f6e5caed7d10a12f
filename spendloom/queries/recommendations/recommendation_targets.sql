SELECT t.uri AS target_resource, t.project, t.type AS resource_type, t.name AS resource_name,
       count(DISTINCT name) AS recommendations
FROM (SELECT name, unnest(targets) AS t FROM {{newest_recommendations}})
GROUP BY ALL
