-- Distinct devices seen in telemetry per device type, airport and day, with their activity rows.
SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day,
       substr(split_part(dev_id, '_', 3), 2) AS device_type,
       CAST(count(DISTINCT dev_id) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM equip_logs) WHERE dev_id <> 'BLOCK'
GROUP BY ALL
