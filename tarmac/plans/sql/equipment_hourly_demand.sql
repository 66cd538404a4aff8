-- Distinct flights served and devices in use per device type and hour.
WITH served AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, hour(f_log_date) AS hour,
         dev_id, substr(split_part(dev_id, '_', 3), 2) AS device_type, flight_pk
  FROM equip_logs
  WHERE assigned = 1 AND duration >= 30 AND operation_name IS DISTINCT FROM 'PCG'
    AND dev_id <> 'BLOCK' AND flight_pk IN (SELECT log_id FROM flights)
)
SELECT airport, day, CAST(hour AS INTEGER) AS hour, device_type,
       CAST(count(DISTINCT flight_pk) AS BIGINT) AS flights,
       CAST(count(DISTINCT dev_id) AS BIGINT) AS devices
FROM served WHERE device_type NOT IN ('BAY', 'SCHE') GROUP BY ALL
