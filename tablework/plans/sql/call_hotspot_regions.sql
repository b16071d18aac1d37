WITH RECURSIVE busy AS (
    SELECT cell_x, cell_y, count(*) AS n_responses FROM located_calls GROUP BY cell_x, cell_y
    QUALIFY count(*) >= avg(count(*)) OVER ()
), edges AS (
    SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
    FROM (SELECT *, unnest([1, -1, 0, 0]) AS dx, unnest([0, 0, 1, -1]) AS dy FROM busy) a
    JOIN busy b ON b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy
), reached(cell_x, cell_y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] FROM busy
    UNION SELECT next_x, next_y, origin FROM reached JOIN edges USING (cell_x, cell_y)
)
SELECT cell_x, cell_y, n_responses, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells, sum(n_responses) OVER (PARTITION BY region)::BIGINT AS region_responses
FROM busy JOIN (SELECT cell_x, cell_y, min(origin) AS region FROM reached GROUP BY ALL) USING (cell_x, cell_y)
