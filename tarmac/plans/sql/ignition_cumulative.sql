-- Running engine-on hours per device through the day, by start hour.
WITH hourly AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         hour(f_log_date) AS hour, sum(duration) AS s
  FROM (SELECT DISTINCT * FROM equip_logs)
  WHERE lower(trim(type)) = 'ig_on' AND duration IS NOT NULL
  GROUP BY ALL
)
SELECT airport, day, dev_id, CAST(hour AS INTEGER) AS hour, round_even(s / 3600.0, 1) AS hours,
       round_even(sum(s) OVER (PARTITION BY airport, day, dev_id ORDER BY hour) / 3600.0, 1)
         AS cumulative_hours
FROM hourly
