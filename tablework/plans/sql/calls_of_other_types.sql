SELECT row_id, call_type FROM fire_calls WHERE call_type <> 'Medical Incident'
