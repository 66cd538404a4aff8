-- Daily on-time scores by body type and terminal, averaged over airlines.
WITH b AS (
  SELECT operation_unit AS airport, CAST(on_block_time AS DATE) AS day, airline, log_id,
         CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1' ELSE terminal_arrival END AS terminal, on_block_time, off_block_time,
         from_airport_iata_code, to_airport_iata_code, aircraft, aircraft_registration_arrival,
         CASE WHEN on_block_time > sta THEN 0 ELSE 1 END AS a0,
         CASE WHEN on_block_time > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
         CASE WHEN off_block_time > std THEN 0 ELSE 1 END AS d0,
         CASE WHEN off_block_time > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15
  FROM flights WHERE on_block_time IS NOT NULL
), keyed AS (
  SELECT b.*, CASE WHEN airport = 22 THEN 'R:' || replace(aircraft_registration_arrival, '-', '')
                   ELSE 'H:' || aircraft END AS ac_key FROM b
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
), typed AS (
  SELECT k.*, CASE WHEN t = 'Bombardier' THEN 'Turboprop' ELSE t END AS body_type FROM (
    SELECT k.*, upper(substr(trim(ac.body_type), 1, 1)) || lower(substr(trim(ac.body_type), 2)) AS t
    FROM keyed k LEFT JOIN ac USING (ac_key)) k
), per_airline AS (
  SELECT airport, day, terminal, body_type, airline, 100.0 * avg(a0) AS a0, 100.0 * avg(a15) AS a15,
         100.0 * avg(d0) AS d0, 100.0 * avg(d15) AS d15
  FROM typed WHERE body_type IS NOT NULL GROUP BY ALL
)
SELECT airport, day, terminal, body_type, CAST(count(*) AS BIGINT) AS airlines,
       avg(a0) AS a0_pct, avg(a15) AS a15_pct, avg(d0) AS d0_pct, avg(d15) AS d15_pct
FROM per_airline GROUP BY ALL
