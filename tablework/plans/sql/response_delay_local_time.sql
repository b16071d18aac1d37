-- The city's clock is 8 hours behind UTC, and 7 from 03:00 on the second Sunday of March to 02:00 on the first Sunday of
-- November (the rule since 2007). That gives a repeated time its first occurrence and moves a skipped one forward.
SELECT row_id, utc[1] AS received_utc, delay AS clock_delay_secs, date_diff('second', utc[1], utc[2]) AS elapsed_delay_secs
FROM (
    SELECT *, [
        t + to_hours(CASE WHEN t >= date_trunc('week', make_date(year(t), 3, 8)) + INTERVAL '6 days 3 hours'
                           AND t < date_trunc('week', make_date(year(t), 11, 1)) + INTERVAL '6 days 2 hours'
                          THEN 7 ELSE 8 END)
        FOR t IN [received, on_scene]
    ] AS utc
    FROM timed_calls
)
