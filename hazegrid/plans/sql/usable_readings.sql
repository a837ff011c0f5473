SELECT * EXCLUDE (_flag_missing_core, _flag_out_of_bbox, _flag_out_of_range, _flag_duplicate)
FROM validate_readings
WHERE NOT (_flag_missing_core OR _flag_out_of_bbox OR _flag_out_of_range OR _flag_duplicate)
