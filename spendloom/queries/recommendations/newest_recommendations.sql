-- The newest snapshot, with each target URI split at its slashes and parsed.
SELECT *, [{
    uri: array_to_string(parts, '/'),
    project: [parts[i] FOR i IN range(3, len(parts))
              IF parts[i] <> '' AND parts[i - 1] = 'projects' AND suffix(parts[i - 2], 'cloudapis.example')][-1],
    type: if(len(parts) > 2 AND parts[-1] <> '', nullif(parts[-2], ''), NULL),
    name: if(len(parts) > 1, nullif(parts[-1], ''), NULL)
} FOR parts IN [string_split(uri, '/') FOR uri IN target_resources IF uri IS NOT NULL]] AS targets
FROM recommendations_export
WHERE ingest_date = (SELECT max(ingest_date) FROM recommendations_export)
