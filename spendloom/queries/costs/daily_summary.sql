SELECT * EXCLUDE lists FROM {{summary_with_lists}}
