SELECT
    call_number, unit_id, incident_number, call_type, received_dttm, entry_dttm, dispatch_dttm, response_dttm,
    on_scene_dttm, transport_dttm, hospital_dttm, call_final_disposition, address, city, zipcode, battalion,
    station_area, box, original_priority, priority, final_priority, als_unit, call_type_group, num_alarms,
    unit_type, unit_sequence_in_call_dispatch, fire_prevention_district, supervisor_district, neighborhood,
    row_id, case_location, analysis_neighborhoods,
    delay AS response_delayed_in_secs, call_day AS incident_date, watch_day AS on_watch_date, available AS available_dt_ts
FROM timed_calls
