SELECT cell_x, cell_y, count(*) AS trips FROM trip_cells GROUP BY 1, 2
