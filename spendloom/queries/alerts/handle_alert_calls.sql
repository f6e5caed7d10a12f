SELECT * EXCLUDE (run, owner) FROM {{handled_requests}} WHERE run = 'calls'
