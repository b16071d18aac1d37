SELECT sum(num_alarms)::BIGINT AS sum_num_alarms, avg(delay) AS avg_response_delayed_in_secs,
    min(delay) AS min_response_delayed_in_secs, max(delay) AS max_response_delayed_in_secs
FROM timed_calls
WHERE delay > 0
