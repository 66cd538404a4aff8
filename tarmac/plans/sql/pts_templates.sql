-- Service-time templates expanded to one row per operation with offsets and anchors.
WITH tmpl AS (
  SELECT w.profile_key, op AS operation, w.log_id, w.entity, w.aircraft_group,
         TRY_CAST(json_extract(w.config, '$."' || op || '".start') AS DOUBLE) AS start_offset,
         json_extract_string(w.config, '$."' || op || '".refs') AS refs,
         TRY_CAST(json_extract(w.config, '$."' || op || '".end') AS DOUBLE) AS end_offset,
         json_extract_string(w.config, '$."' || op || '".refe') AS refe
  FROM (SELECT profile_key, arg_min(log_id, log_id) AS log_id, arg_min(entity, log_id) AS entity,
               arg_min(aircraft_group, log_id) AS aircraft_group, arg_min(config, log_id) AS config
        FROM pts_config GROUP BY profile_key) w,
       (SELECT unnest(json_keys(w.config)) AS op WHERE json_valid(w.config))
)
SELECT * FROM tmpl
