-- The grid cell of each trip with valid coordinates.
SELECT
    place,
    floor(startlat / (25 / 111320))::BIGINT AS cell_y,
    floor(startlng * cos(radians((cell_y + 0.5)::DOUBLE * (25 / 111320))) / (25 / 111320))::BIGINT AS cell_x
FROM ordered_trips
WHERE startlat BETWEEN -90 AND 90 AND startlng BETWEEN -180 AND 180 AND NOT (startlat = 0 AND startlng = 0)
