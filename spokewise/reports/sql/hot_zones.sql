-- Names spread from the cells without a lower neighbour; each cell keeps the lowest that reaches it.
WITH RECURSIVE busy AS (
    SELECT * FROM trip_density_grid WHERE trips >= 5
), links AS (
    SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
    FROM (SELECT * FROM busy, range(-2, 3) x(dx), range(-1, 2) y(dy)) a
    JOIN busy b ON b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy
), reached AS (
    SELECT cell_x, cell_y, [cell_y, cell_x] AS origin FROM links
    GROUP BY 1, 2
    HAVING min([next_y, next_x]) = [cell_y, cell_x]
    UNION
    SELECT next_x, next_y, origin FROM reached JOIN links USING (cell_x, cell_y)
)
SELECT
    cell_x, cell_y, trips, lowest[2] AS zone_x, lowest[1] AS zone_y,
    count(*) OVER (PARTITION BY lowest) AS zone_cells,
    sum(trips) OVER (PARTITION BY lowest)::BIGINT AS zone_trips
FROM busy
JOIN (SELECT cell_x, cell_y, min(origin) AS lowest FROM reached GROUP BY 1, 2) USING (cell_x, cell_y)
