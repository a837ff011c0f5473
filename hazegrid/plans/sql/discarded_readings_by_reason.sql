WITH reasons AS (
    SELECT r.location_id,
           CASE WHEN v.row_id IS NULL THEN 'pollutant' WHEN _flag_missing_core THEN 'missing' WHEN _flag_out_of_bbox
               THEN 'box'
                WHEN _flag_out_of_range THEN 'range' WHEN _flag_duplicate THEN 'duplicate' ELSE 'kept' END AS reason
    FROM readings r LEFT JOIN validate_readings v ON r.row_id = v.row_id
)
SELECT location_id, count(*) AS n_rows,
       count(*) FILTER (reason = 'pollutant') AS n_other_pollutant,
       count(*) FILTER (reason = 'missing') AS n_missing_core,
       count(*) FILTER (reason = 'box') AS n_out_of_bbox, count(*) FILTER (reason = 'range') AS n_out_of_range,
       count(*) FILTER (reason = 'duplicate') AS n_duplicate, count(*) FILTER (reason = 'kept') AS n_kept
FROM reasons
GROUP BY location_id
