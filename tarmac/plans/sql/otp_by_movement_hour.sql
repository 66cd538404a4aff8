-- Hourly runway-basis punctuality: arrivals by arrival hour, departures by departure hour.
WITH r AS (
  SELECT *, CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1' ELSE terminal_arrival END AS terminal,
         CASE WHEN arr > sta THEN 0 ELSE 1 END AS a0,
         CASE WHEN arr > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
         CASE WHEN dep > std THEN 0 ELSE 1 END AS d0,
         CASE WHEN dep > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15
  FROM (SELECT *, operation_unit AS airport, coalesce(ata, sensor_ata) AS arr, coalesce(atd, sensor_atd) AS dep
        FROM flights)
  WHERE arr IS NOT NULL AND dep IS NOT NULL AND sta IS NOT NULL
)
SELECT airport, airline, terminal, 'A' AS side, CAST(hour(arr) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS movements,
       avg(a0) AS on_time_0, avg(a15) AS on_time_15 FROM r GROUP BY ALL
UNION ALL
SELECT airport, airline, terminal, 'D', CAST(hour(dep) AS INTEGER), CAST(count(*) AS BIGINT), avg(d0), avg(d15)
FROM r GROUP BY ALL
