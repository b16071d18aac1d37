SELECT DISTINCT battalion, station_area FROM fire_calls
