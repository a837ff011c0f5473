WITH points AS (
    SELECT city_id, epsg, unnest(['sw', 'ne']) AS corner, unnest([lon_min, lon_max]) AS lon,
           unnest([lat_min, lat_max]) AS lat
    FROM city_boxes
), corners AS ($utm_from_degrees)
SELECT city_id, sw.epsg, sw.x - 200 AS x0, ne.y + 200 AS y0,
       ceil((ne.x - sw.x + 400) / 100)::INT AS width, ceil((ne.y - sw.y + 400) / 100)::INT AS height
FROM corners sw JOIN corners ne USING (city_id)
WHERE sw.corner = 'sw' AND ne.corner = 'ne' AND width > 0 AND height > 0
