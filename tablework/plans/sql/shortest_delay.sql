SELECT min(delay) AS min_delay_secs FROM timed_calls WHERE delay > 0
