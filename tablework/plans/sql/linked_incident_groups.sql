WITH RECURSIVE pairs AS (
    SELECT DISTINCT call_number, incident_number FROM fire_calls WHERE call_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.call_number, b.call_number AS other FROM pairs a JOIN pairs b USING (incident_number)
), reached(call_number, origin) AS (
    SELECT call_number, call_number FROM pairs
    UNION SELECT other, origin FROM reached JOIN links USING (call_number)
), members AS (
    SELECT call_number, min(origin) AS group_id FROM reached GROUP BY call_number
), sizes AS (
    SELECT group_id, count(DISTINCT call_number) AS n_calls, count(DISTINCT incident_number) AS n_incidents
    FROM members JOIN pairs USING (call_number)
    GROUP BY group_id
)
SELECT call_number, group_id, n_calls, n_incidents FROM members JOIN sizes USING (group_id)
