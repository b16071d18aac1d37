SELECT row_id AS id, neighborhood AS name, case_location AS geometry FROM fire_calls
