WITH scored AS (
    SELECT *, (sum(n_sites * level_pm25) OVER city + level_pm25) / (sum(n_sites) OVER city + 1) AS network_pm25
    FROM cell_levels
    WINDOW city AS (PARTITION BY city_id)
)
SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY round(abs(target_pm25 - network_pm25), 6), row_idx,
           col_idx)::INT AS site_rank,
       row_idx, col_idx, lon, lat, level_pm25, target_pm25, network_pm25
FROM scored JOIN clipped_cells USING (city_id, row_idx, col_idx)
WHERE people > 0 AND n_sites = 0
QUALIFY site_rank <= 5
