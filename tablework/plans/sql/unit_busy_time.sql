SELECT unit_id, sum(n_intervals)::BIGINT AS n_intervals, count(*) AS n_spells,
    sum(date_diff('second', opened, closed))::BIGINT AS busy_secs, max(date_diff('second', opened, closed)) AS longest_spell_secs
FROM busy_spells
GROUP BY unit_id
