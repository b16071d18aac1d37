SELECT incident_number, available_dttm, call_type FROM fire_calls WHERE call_type <> 'Medical Incident'
