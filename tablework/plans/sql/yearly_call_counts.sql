SELECT year(call_day)::INTEGER AS call_year, count(*) AS n_calls FROM timed_calls GROUP BY 1
