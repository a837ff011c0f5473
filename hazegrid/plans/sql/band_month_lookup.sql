SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY month)::INT AS band, strftime(month, '%Y-%m') AS label
FROM satellite_months
