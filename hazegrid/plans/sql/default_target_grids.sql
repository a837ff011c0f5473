WITH steps AS (
    SELECT r.*, g.epsg AS zone, unnest(range(21)) / 20 AS t
    FROM raster_georeferences r JOIN common_grids g USING (city_id)
    WHERE r.epsg = 4326 OR r.epsg BETWEEN 32601 AND 32660 OR r.epsg BETWEEN 32701 AND 32760
), points AS (
    SELECT city_id, layer, epsg, zone, sqrt(width ** 2 + height ** 2) AS diagonal,
           x0 + unnest([t, t, 0, 1]) * width * dx AS x, y0 + unnest([0, 1, t, t]) * height * dy AS y
    FROM steps
), in_degrees AS (
    SELECT city_id, layer, diagonal, if(epsg = 4326, x, lon) AS lon, if(epsg = 4326, y, lat) AS lat, zone AS epsg
    FROM ($degrees_from_utm)
)
SELECT city_id, layer, epsg, min(x) AS x0, max(y) AS y0,
       sqrt((max(x) - min(x)) ** 2 + (max(y) - min(y)) ** 2) / diagonal AS cell_size,
       greatest(1, floor((max(x) - min(x)) / cell_size + 0.5))::INT AS width,
       greatest(1, floor((max(y) - min(y)) / cell_size + 0.5))::INT AS height
FROM (WITH points AS (FROM in_degrees) $utm_from_degrees)
GROUP BY city_id, layer, epsg, diagonal
