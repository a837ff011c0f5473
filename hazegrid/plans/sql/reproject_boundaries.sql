WITH features AS (
    SELECT feature_id, city_id, crs[6:]::INT AS epsg,
           CASE geojson ->> 'type' WHEN 'Polygon' THEN [try_cast(geojson -> 'coordinates' AS DOUBLE[][][])]
                                   WHEN 'MultiPolygon'
                                       THEN try_cast(geojson -> 'coordinates' AS DOUBLE[][][][]) END AS polygons
    FROM boundaries
    WHERE regexp_full_match(crs, 'EPSG:(4326|32[67](0[1-9]|[1-5]\d|60))') AND json_valid(geojson)
), polygons AS (
    SELECT * EXCLUDE polygons, unnest(polygons) AS rings, generate_subscripts(polygons, 1)::INT - 1 AS polygon_idx
           FROM features
), rings AS (
    SELECT * EXCLUDE rings, unnest(rings) AS ring, generate_subscripts(rings, 1)::INT - 1 AS ring_idx FROM polygons
), points AS (
    SELECT * EXCLUDE ring, unnest(ring)[1] AS x, unnest(ring)[2] AS y,
           generate_subscripts(ring, 1)::INT - 1 AS vertex_idx FROM rings
), in_degrees AS (
    SELECT feature_id, polygon_idx, ring_idx, vertex_idx, city_id, if(epsg = 4326, x, lon) AS lon,
           if(epsg = 4326, y, lat) AS lat
    FROM ($degrees_from_utm)
), zoned AS (
    SELECT *, (if(min(lat) OVER city + max(lat) OVER city >= 0, 32600, 32700)
               + least(60, floor(((min(lon) OVER city + max(lon) OVER city) / 2 + 180) / 6) + 1))::INT AS epsg
    FROM in_degrees
    WINDOW city AS (PARTITION BY city_id)
)
FROM (WITH points AS (FROM zoned) $utm_from_degrees)
