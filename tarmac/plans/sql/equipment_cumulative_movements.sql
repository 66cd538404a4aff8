-- Running count through the day of each device's movements longer than 30 seconds.
WITH hourly AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         hour(f_log_date) AS hour, count(*) AS movements
  FROM (SELECT DISTINCT * FROM equip_logs)
  WHERE lower(trim(type)) = 'movement' AND duration > 30
  GROUP BY ALL
)
SELECT airport, day, dev_id, CAST(hour AS INTEGER) AS hour, CAST(movements AS BIGINT) AS movements,
       CAST(sum(movements) OVER (PARTITION BY airport, day, dev_id ORDER BY hour) AS BIGINT)
         AS cumulative_movements
FROM hourly
