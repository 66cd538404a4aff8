-- Mean distinct flights served per device, by device type, airport and day.
WITH served AS (
  SELECT DISTINCT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         substr(split_part(dev_id, '_', 3), 2) AS device_type, flight_pk
  FROM equip_logs
  WHERE assigned = 1 AND duration >= 30 AND operation_name IS DISTINCT FROM 'PCG'
    AND dev_id <> 'BLOCK' AND flight_pk IN (SELECT log_id FROM flights)
), per_dev AS (
  SELECT airport, day, dev_id, device_type, count(*) AS flights FROM served GROUP BY ALL
)
SELECT airport, day, device_type, CAST(count(*) AS BIGINT) AS devices,
       round_even(avg(flights), 1) AS mean_flights
FROM per_dev GROUP BY ALL
