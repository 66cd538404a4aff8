-- Hourly engine-on hours per device type, each interval counted in its start hour.
SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day,
       CAST(hour(f_log_date) AS INTEGER) AS hour, substr(split_part(dev_id, '_', 3), 2) AS device_type,
       round_even(sum(duration) / 3600.0, 1) AS hours
FROM (SELECT DISTINCT * FROM equip_logs)
WHERE lower(trim(type)) = 'ig_on' AND duration IS NOT NULL
GROUP BY ALL
