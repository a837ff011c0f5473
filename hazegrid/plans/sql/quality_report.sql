SELECT source, metric, value::DOUBLE AS value,
       if(source_type = 'tabular', (2000 * value + n) // nullif(2 * n, 0) / 10,
          coalesce((200000 * value + n) // nullif(2 * n, 0) / 1000, 0)) AS pct
FROM (SELECT *, unnest(map_keys(checks)) AS metric, unnest(map_values(checks)) AS value FROM source_metrics)
UNION ALL
SELECT source, unnest(map_keys(facts)), unnest(map_values(facts)), NULL FROM source_metrics
