-- Kilometres travelled per device and day from movement legs, with the fleet mean.
WITH per_dev AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         substr(split_part(dev_id, '_', 3), 2) AS device_type, sum(leg_size) AS metres
  FROM (SELECT DISTINCT * FROM equip_logs)
  WHERE lower(trim(type)) = 'movement' AND leg_size IS NOT NULL AND leg_size < 10000
  GROUP BY ALL
)
SELECT airport, day, dev_id, device_type, metres / 1000.0 AS km,
       round_even(sum(metres) OVER (PARTITION BY airport, day)
                  / (1000.0 * count(*) OVER (PARTITION BY airport, day)), 1) AS fleet_mean_km
FROM per_dev
