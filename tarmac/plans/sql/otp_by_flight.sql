-- Runway-basis on-time percentages per flight pair and route over the whole period.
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
SELECT airport, airline, split_part(flight_number_arrival, ' ', 1) AS carrier, flight_number_arrival,
       flight_number_departure, terminal, from_airport_iata_code, to_airport_iata_code,
       CAST(count(*) AS BIGINT) AS flights,
       100.0 * avg(a0) AS a0_pct, 100.0 * avg(a15) AS a15_pct, 100.0 * avg(d0) AS d0_pct, 100.0 * avg(d15) AS d15_pct
FROM r WHERE terminal NOT IN ('X', 'Z') GROUP BY ALL
