SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(date|dttm)$')) FROM fire_calls
