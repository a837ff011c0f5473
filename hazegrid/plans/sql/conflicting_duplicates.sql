WITH judged AS (
    SELECT *, _flag_missing_core OR _flag_out_of_bbox OR _flag_out_of_range AS bad
    FROM validate_readings
    WHERE location_id IS NOT NULL AND date IS NOT NULL
)
SELECT location_id, date, parameter, count(*) AS n_rows, min(row_id) AS first_row_id,
       first(value ORDER BY row_id) AS earliest_value, last(value ORDER BY row_id) AS latest_value,
       bool_or(bad AND NOT _flag_duplicate) AND bool_or(_flag_duplicate AND NOT bad) AS loses_good_row
FROM judged
GROUP BY location_id, date, parameter
HAVING count(DISTINCT value) + max((value IS NULL)::INT) > 1
