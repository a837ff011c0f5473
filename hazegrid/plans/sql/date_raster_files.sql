WITH named AS (
    SELECT package, path,
           regexp_extract(regexp_extract(path, '^satellite/(.*)\.tiff?$', 1), '(\d{4})[-_]?(\d\d)', ['year', 'number'])
               AS part
    FROM raw_files
    WHERE regexp_full_match(path, 'satellite/[^/]*\.tiff?')
), dated AS (
    SELECT package, path,
           CASE WHEN part.year = '' THEN 'undated'
                WHEN part.year = '0000' OR part.number NOT BETWEEN '01' AND '12' THEN 'impossible'
                    ELSE 'dated' END AS status,
           if(status = 'dated', try_cast(part.year || '-' || part.number || '-01' AS DATE), NULL) AS month
    FROM named
)
SELECT *, count(month) OVER (PARTITION BY package, month) > 1 AS repeated FROM dated
