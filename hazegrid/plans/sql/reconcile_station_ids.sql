WITH registry AS (SELECT station_id AS id FROM usable_stations WHERE station_id IS NOT NULL),
archive AS (SELECT location_id AS id, count(*) AS n FROM usable_readings GROUP BY 1)
SELECT coalesce(r.id, a.id) AS site_id,
       CASE WHEN a.id IS NULL THEN 'registry_only' WHEN r.id IS NULL THEN 'archive_only' ELSE 'both' END AS status,
       coalesce(a.n, 0) AS n_readings,
       CASE WHEN a.id IS NULL THEN (SELECT min(o.id)
           FROM archive o WHERE lower(trim(o.id, ' ')) = lower(trim(r.id, ' ')))
            WHEN r.id IS NULL THEN (SELECT min(o.id)
                FROM registry o WHERE lower(trim(o.id, ' ')) = lower(trim(a.id, ' ')))
       END AS near_miss
FROM registry r FULL JOIN archive a ON r.id = a.id
