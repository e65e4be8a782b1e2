-- The points that parking hubs are placed among.
SELECT start_city, startlat, startlng FROM ordered_trips JOIN trip_cells USING (place) WHERE start_city IS NOT NULL
