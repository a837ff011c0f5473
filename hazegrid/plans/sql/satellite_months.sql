SELECT DISTINCT city_id, month FROM satellite_cells
