-- One row per summary row and entry of its four label lists, and one without an entry for a row that has none.
SELECT pk, usage_start_date, entry.*
FROM (
    SELECT pk, usage_start_date, unnest(flatten([
        [NULL],
        [{list: 'labels', position: i, key: e.key, value: ifnull(e.value, 'No Label Value')} FOR e, i IN lists.labels],
        [{list: 'project_labels', position: i, key: e.key, value: ifnull(e.value, 'No Project Label Value')}
         FOR e, i IN lists.project_labels],
        [{list: 'system_labels', position: i, key: e.key, value: ifnull(e.value, 'No System Label Value')}
         FOR e, i IN lists.system_labels],
        [{list: 'tags', position: i, key: e.key, value: ifnull(e.value, 'No Tag Value')} FOR e, i IN lists.tags]
    ])) AS entry
    FROM {{summary_with_lists}}
)
