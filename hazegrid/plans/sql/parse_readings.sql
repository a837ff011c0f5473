WITH typed AS (
    SELECT row_id, location_id, city,
           if(regexp_full_match(COLUMNS('^(latitude|longitude|value)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(COLUMNS('^(latitude|longitude|value)$') AS DOUBLE), NULL) AS "\1",
           parameter, unit,
           regexp_extract(date, '^ *(\d{4}-\d\d-\d\d)'
                             || '(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)? *$',
                          ['day', 'time', 'sign', 'hours', 'minutes']) AS part
    FROM readings
    WHERE lower(parameter) IN ('pm25', 'pm2.5')
), timed AS (
    SELECT *, try_cast(trim(part.day || ' ' || part.time[:15]) AS TIMESTAMP)
              - to_minutes(coalesce(if(part.sign = '-', -1,
                  1) * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0)) AS date
    FROM typed
)
SELECT row_id, location_id, city, latitude, longitude, parameter, value, unit, date, 'OpenAQ' AS source,
       date::DATE AS day, date_trunc('month', date)::DATE AS month, day(last_day(date))::INT AS days_in_month
FROM timed
