SELECT city_id, row_idx, col_idx, if(people BETWEEN 0 AND 50000, people, NULL) AS people FROM present_population
