SELECT 'rows' AS question, 'all' AS label, count(*)::DOUBLE AS answer FROM timed_exports
UNION ALL SELECT 'call_types', 'all', count(DISTINCT call_type) FROM timed_exports
UNION ALL SELECT 'non_medical', 'all', count(*) FROM timed_exports WHERE call_type <> 'Medical Incident'
UNION ALL SELECT 'slow', 'all', count(*) FROM timed_exports WHERE delay > 300
UNION ALL (
    SELECT 'top_type', call_type, count(*) FROM timed_exports WHERE call_type IS NOT NULL
    GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
)
UNION ALL SELECT 'year', year(call_day)::VARCHAR, count(*) FROM timed_exports WHERE call_day IS NOT NULL GROUP BY 2
UNION ALL SELECT 'week', week(call_day)::VARCHAR, count(*) FROM timed_exports WHERE year(call_day) = 2023 GROUP BY 2
UNION ALL SELECT 'zip', '94102', count(DISTINCT neighborhood) FROM timed_exports WHERE zipcode = 94102
UNION ALL SELECT 'zip', '94103', count(DISTINCT neighborhood) FROM timed_exports WHERE zipcode = 94103
UNION ALL SELECT 'response', 'alarms', sum(num_alarms) FROM timed_exports WHERE delay > 0
UNION ALL SELECT 'response', 'avg', avg(delay) FROM timed_exports WHERE delay > 0
UNION ALL SELECT 'response', 'min', min(delay) FROM timed_exports WHERE delay > 0
UNION ALL SELECT 'response', 'max', max(delay) FROM timed_exports WHERE delay > 0
UNION ALL (
    SELECT 'worst', neighborhood, avg(delay) FROM timed_exports
    WHERE delay > 0 AND year(call_day) = 2018 AND neighborhood IS NOT NULL
    GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20
)
