SELECT sum(num_alarms)::BIGINT AS sum_num_alarms FROM fire_calls
