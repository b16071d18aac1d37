SELECT avg(delay) AS avg_delay_secs FROM timed_calls WHERE delay > 0
