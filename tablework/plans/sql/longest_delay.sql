SELECT max(delay) AS max_delay_secs FROM timed_calls WHERE delay > 0
