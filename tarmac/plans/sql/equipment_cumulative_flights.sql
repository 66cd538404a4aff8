-- Running total through the day of each device's hourly distinct flights served.
WITH served AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, hour(f_log_date) AS hour,
         dev_id, flight_pk
  FROM equip_logs
  WHERE assigned = 1 AND duration >= 30 AND operation_name IS DISTINCT FROM 'PCG'
    AND dev_id <> 'BLOCK' AND flight_pk IN (SELECT log_id FROM flights)
), hourly AS (
  SELECT airport, day, dev_id, hour, count(DISTINCT flight_pk) AS hourly_flights
  FROM served GROUP BY ALL
)
SELECT airport, day, dev_id, CAST(hour AS INTEGER) AS hour,
       CAST(hourly_flights AS BIGINT) AS hourly_flights,
       CAST(sum(hourly_flights) OVER (PARTITION BY airport, day, dev_id ORDER BY hour) AS BIGINT)
         AS cumulative_flights
FROM hourly
