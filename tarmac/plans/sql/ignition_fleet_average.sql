-- Daily fleet mean engine-on hours, also as hours and minutes without wrapping at 24.
WITH per_dev AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         CAST(round_even(sum(duration) / 360.0, 0) AS BIGINT) AS tenths
  FROM (SELECT DISTINCT * FROM equip_logs)
  WHERE lower(trim(type)) = 'ig_on' AND duration IS NOT NULL
  GROUP BY ALL
), per_day AS (
  SELECT airport, day, count(*) AS devices, sum(tenths) AS tenths FROM per_dev GROUP BY ALL
)
SELECT airport, day, CAST(devices AS BIGINT) AS devices, tenths / (devices * 10.0) AS mean_hours,
       CAST(floor(round_even(tenths * 6.0 / devices, 0) / 60) AS BIGINT) AS as_hours,
       CAST(round_even(tenths * 6.0 / devices, 0) % 60 AS BIGINT) AS as_minutes
FROM per_day
