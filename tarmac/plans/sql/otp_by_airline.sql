-- Daily block-time on-time percentages per airport, airline and terminal.
WITH b AS (
  SELECT operation_unit AS airport, CAST(on_block_time AS DATE) AS day, airline, log_id,
         CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1' ELSE terminal_arrival END AS terminal, on_block_time, off_block_time,
         from_airport_iata_code, to_airport_iata_code, aircraft, aircraft_registration_arrival,
         CASE WHEN on_block_time > sta THEN 0 ELSE 1 END AS a0,
         CASE WHEN on_block_time > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
         CASE WHEN off_block_time > std THEN 0 ELSE 1 END AS d0,
         CASE WHEN off_block_time > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15
  FROM flights WHERE on_block_time IS NOT NULL
)
SELECT airport, day, airline, terminal, CAST(count(*) AS BIGINT) AS flights,
       100.0 * avg(a0) AS a0_pct, 100.0 * avg(a15) AS a15_pct, 100.0 * avg(d0) AS d0_pct, 100.0 * avg(d15) AS d15_pct
FROM b GROUP BY ALL
