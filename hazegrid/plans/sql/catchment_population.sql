WITH along_rows AS (
    SELECT city_id, row_idx, col_idx, sum(people) OVER line AS so_far,
           sum(people) OVER (line ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near,
           sum(people) OVER (line ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING) AS middle,
           sum(people) OVER (line ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING) AS far
    FROM validate_population
    WINDOW line AS (PARTITION BY city_id, row_idx ORDER BY col_idx)
)
SELECT city_id, row_idx, col_idx, coalesce(sum(so_far) OVER line, 0) AS cumulative_people,
       coalesce(sum(near) OVER (line ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING), 0) AS people_within_5,
       coalesce(sum(middle) OVER (line ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING), 0) AS people_within_20,
       coalesce(sum(far) OVER (line ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING), 0) AS people_within_50
FROM along_rows
WINDOW line AS (PARTITION BY city_id, col_idx ORDER BY row_idx)
