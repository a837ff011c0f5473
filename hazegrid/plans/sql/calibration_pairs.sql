FROM reliable_station_months WHERE satellite_pm25 IS NOT NULL
