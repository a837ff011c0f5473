WITH corrected AS (
    SELECT city_id, month, sum(least(1000, greatest(0, intercept + slope * pm25)) * people) / nullif(sum(people), 0)
           AS corrected_pm25
    FROM paired_cells JOIN linear_bias_correction USING (city_id)
    WHERE pm25 IS NOT NULL AND slope IS NOT NULL
    GROUP BY city_id, month
)
SELECT city_id, month, exposure_pm25, network_pm25, corrected_pm25, corrected_pm25 - network_pm25 AS corrected_gap
FROM network_gap LEFT JOIN corrected USING (city_id, month)
