SELECT source, source_type, n AS n_records,
       map_keys(checks)[list_position(map_values(checks), list_max(map_values(checks)))] AS key_concern,
       list_max(map_values(checks)) AS concern_count
FROM source_metrics
