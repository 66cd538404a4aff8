-- Daily arrival punctuality by origin class beside departure punctuality by destination class.
WITH b AS (
  SELECT operation_unit AS airport, CAST(on_block_time AS DATE) AS day, airline, log_id,
         CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1' ELSE terminal_arrival END AS terminal, on_block_time, off_block_time,
         from_airport_iata_code, to_airport_iata_code, aircraft, aircraft_registration_arrival,
         CASE WHEN on_block_time > sta THEN 0 ELSE 1 END AS a0,
         CASE WHEN on_block_time > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
         CASE WHEN off_block_time > std THEN 0 ELSE 1 END AS d0,
         CASE WHEN off_block_time > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15
  FROM flights WHERE on_block_time IS NOT NULL
), sides AS (
  SELECT airport, day, airline, terminal,
         CASE WHEN from_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS route_class,
         'A' AS side, a0 AS f0, a15 AS f15 FROM b
  UNION ALL
  SELECT airport, day, airline, terminal,
         CASE WHEN to_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END,
         'D', d0, d15 FROM b
)
SELECT airport, day, airline, terminal, route_class,
       CAST(count(*) FILTER (WHERE side = 'A') AS BIGINT) AS arrivals,
       100.0 * avg(f0) FILTER (WHERE side = 'A') AS a0_pct, 100.0 * avg(f15) FILTER (WHERE side = 'A') AS a15_pct,
       CAST(count(*) FILTER (WHERE side = 'D') AS BIGINT) AS departures,
       100.0 * avg(f0) FILTER (WHERE side = 'D') AS d0_pct, 100.0 * avg(f15) FILTER (WHERE side = 'D') AS d15_pct
FROM sides GROUP BY ALL
