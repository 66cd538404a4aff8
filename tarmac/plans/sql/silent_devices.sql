-- Master devices that sent no telemetry on a day of the telemetry period.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(f_log_date AS DATE)), max(CAST(f_log_date AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM equip_logs
), master AS (SELECT DISTINCT dev_id, operation_unit, equipment FROM equipment),
seen AS (SELECT DISTINCT CAST(f_log_date AS DATE) AS day, dev_id FROM equip_logs)
SELECT d.day, m.dev_id, m.operation_unit AS airport,
       substr(split_part(m.dev_id, '_', 3), 2) AS device_type, m.equipment
FROM days d CROSS JOIN master m
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.day = d.day AND s.dev_id = m.dev_id)
