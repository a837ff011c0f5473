WITH grids AS (
    SELECT city_id, layer, if(crs IS NULL, 4326, try_cast(regexp_extract(crs, '^EPSG:(\d+)$', 1) AS INT)) AS epsg,
           x0, y0, dx, dy, width, height
    FROM raster_grids
    UNION ALL BY NAME
    SELECT city_id, 'satellite' AS layer, 4326 AS epsg, count(DISTINCT lon)::INT AS width,
           count(DISTINCT lat)::INT AS height,
           (max(lon) - min(lon)) / (width - 1) AS dx, (min(lat) - max(lat)) / (height - 1) AS dy,
           min(lon) - dx / 2 AS x0, max(lat) - dy / 2 AS y0
    FROM satellite_cells
    GROUP BY city_id
    HAVING width > 1 AND height > 1
)
SELECT *, least(x0, x0 + width * dx) AS x_min, least(y0, y0 + height * dy) AS y_min,
       greatest(x0, x0 + width * dx) AS x_max, greatest(y0, y0 + height * dy) AS y_max
FROM grids
