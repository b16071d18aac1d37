SELECT DISTINCT year(call_day)::INTEGER AS call_year FROM timed_calls ORDER BY 1 DESC NULLS LAST
