SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n_rows, count(v.row_id) AS n_pm25,
       count(*) FILTER (_flag_missing_core) AS n_missing_core, count(*) FILTER (_flag_out_of_bbox) AS n_out_of_bbox,
       count(*) FILTER (_flag_out_of_range) AS n_out_of_range,
       count(*) FILTER (make_timestamp(epoch_us(received_at)) > v.date + INTERVAL 48 HOURS) AS n_late
FROM readings r LEFT JOIN validate_readings v ON r.row_id = v.row_id
GROUP BY 1
