WITH RECURSIVE points AS (
    SELECT a.row_id AS a, b.row_id AS b, a.epsg, a.station_x, a.station_y, b.longitude AS lon, b.latitude AS lat
    FROM stations_in_box a JOIN stations_in_box b ON a.row_id < b.row_id AND abs(a.latitude - b.latitude) < 0.01
), links AS (
    SELECT unnest([a, b]) AS here, unnest([b, a]) AS there
    FROM ($utm_from_degrees)
    WHERE sqrt((x - station_x) ** 2 + (y - station_y) ** 2) <= 200
), reached AS (
    SELECT row_id, row_id AS other FROM stations_in_box
    UNION
    SELECT row_id, there FROM reached JOIN links ON other = here
)
SELECT row_id, station_id, group_id, count(*) OVER site AS group_size,
       count(DISTINCT (latitude, longitude)) OVER site AS n_positions
FROM stations_in_box JOIN (SELECT row_id, min(other) AS group_id FROM reached GROUP BY 1) USING (row_id)
WINDOW site AS (PARTITION BY group_id)
