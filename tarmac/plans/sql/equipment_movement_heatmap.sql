-- Movements longer than 30 seconds per device type and hour.
SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day,
       CAST(hour(f_log_date) AS INTEGER) AS hour,
       substr(split_part(dev_id, '_', 3), 2) AS device_type, CAST(count(*) AS BIGINT) AS movements
FROM (SELECT DISTINCT * FROM equip_logs)
WHERE lower(trim(type)) = 'movement' AND duration > 30
GROUP BY ALL
