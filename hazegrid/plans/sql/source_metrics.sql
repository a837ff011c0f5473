-- One row per source with its size, its checks in the order in which they are listed, and its other metrics.
SELECT 'CPCB' AS source, 'tabular' AS source_type, count(*) AS n,
       MAP {'_flag_missing_coords': count(*) FILTER (_flag_missing_coords),
            '_flag_out_of_bbox': count(*) FILTER (_flag_out_of_bbox),
            '_flag_duplicate_station': count(*) FILTER (_flag_duplicate_station),
            '_flag_duplicate_location': count(*) FILTER (_flag_duplicate_location)} AS checks,
       MAP {'records_in': n::DOUBLE, 'records_out': n} AS facts
FROM validate_stations
UNION ALL
SELECT 'OpenAQ', 'tabular', count(*),
       MAP {'_flag_missing_core': count(*) FILTER (_flag_missing_core),
            '_flag_out_of_bbox': count(*) FILTER (_flag_out_of_bbox),
            '_flag_out_of_range': count(*) FILTER (_flag_out_of_range),
            '_flag_duplicate': count(*) FILTER (_flag_duplicate),
            'station_months_below_completeness_threshold': (SELECT count(*)
                FROM monthly_completeness WHERE below_threshold)},
       MAP {'records_in': count(*), 'records_out': count(*),
           'station_months': (SELECT count(*) FROM monthly_completeness)}
FROM validate_readings
UNION ALL
SELECT 'SatPM', 'raster', count(*),
       (SELECT MAP {'n_nan': coalesce(sum(n_nan), 0)::BIGINT,
           'n_out_of_range': coalesce(sum(n_out_of_range), 0)::BIGINT}
        FROM satellite_profile),
       MAP {'n_cells': count(*), 'min': min(pm25), 'max': max(pm25), 'mean': avg(pm25),
           'n_months': count(DISTINCT month)}
FROM validate_satellite
UNION ALL
SELECT 'WorldPop', 'raster', count(*),
       (SELECT MAP {'n_nodata': coalesce(sum(n_nodata), 0)::BIGINT,
           'n_out_of_range': coalesce(sum(n_out_of_range), 0)::BIGINT}
        FROM population_profile),
       MAP {'n_cells': count(*), 'min': min(people), 'max': max(people),
           'total_population_sum': coalesce(sum(people), 0)}
FROM validate_population
