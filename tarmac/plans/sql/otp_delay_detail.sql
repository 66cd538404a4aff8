-- Per visit, signed block-time delays against schedule with route classes and body type.
WITH f AS (
  SELECT *, operation_unit AS airport,
         CASE WHEN operation_unit = 22 THEN 'R:' || replace(aircraft_registration_arrival, '-', '')
              ELSE 'H:' || aircraft END AS ac_key
  FROM flights WHERE on_block_time IS NOT NULL
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
)
SELECT log_id, airport, CAST(on_block_time AS DATE) AS day, airline, flight_number_arrival, flight_number_departure,
       CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1' ELSE terminal_arrival END AS terminal,
       CASE WHEN from_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS origin_class,
       CASE WHEN to_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS destination_class,
       CASE WHEN t = 'Bombardier' THEN 'Turboprop' ELSE t END AS body_type,
       CAST(round_even(epoch_us(on_block_time - sta) / 60e6, 0) AS BIGINT) AS arrival_delay_min,
       CAST(round_even(epoch_us(off_block_time - std) / 60e6, 0) AS BIGINT) AS departure_delay_min
FROM (SELECT f.*, upper(substr(trim(ac.body_type), 1, 1)) || lower(substr(trim(ac.body_type), 2)) AS t
      FROM f LEFT JOIN ac USING (ac_key))
