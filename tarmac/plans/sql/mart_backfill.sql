-- Turnaround mart rows rebuilt for March 2024 from the whole flights table.
WITH f AS (
  SELECT log_id, operation_unit AS airport, on_block_time, off_block_time, atd,
         CASE WHEN airline IN ('', 'None', 'nan') THEN NULL ELSE airline END AS airline, CASE WHEN flight_number_departure IN ('', 'None', 'nan') THEN NULL ELSE flight_number_departure END AS flight_number_departure,
         CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type, CASE WHEN to_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE to_airport_iata_code END AS to_airport_iata_code,
         CASE WHEN bay IN ('', 'None', 'nan') THEN NULL ELSE bay END AS bay, CASE WHEN aircraft IN ('', 'None', 'nan') THEN NULL ELSE aircraft END AS aircraft,
         CASE WHEN aircraft_registration_arrival IN ('', 'None', 'nan') THEN NULL ELSE aircraft_registration_arrival END AS aircraft_registration_arrival
  FROM flights
), t AS (
  SELECT *, date_sub('minute', on_block_time, coalesce(off_block_time, atd - INTERVAL 5 MINUTE)) AS tm
  FROM f
), d AS (
  SELECT t.*, u.day FROM t,
    (SELECT unnest(list_distinct(list_filter([CAST(t.on_block_time AS DATE), CAST(t.off_block_time AS DATE)],
                                             lambda x: x IS NOT NULL))) AS day) u
  WHERE tm IS NOT NULL
    AND (CAST(on_block_time AS DATE) = u.day OR (CAST(on_block_time AS DATE) < u.day AND tm <= 240))
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
), visits AS (
  SELECT d.airport, d.day, d.log_id, coalesce(d.airline, 'unknown') AS airline,
         coalesce(d.flight_number_departure, 'unknown') AS flight_number_departure,
         coalesce(CASE WHEN d.airport IN (4, 13) THEN 'Domestic' ELSE d.flight_type END, 'unknown') AS flight_type,
         CASE WHEN d.to_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS destination_class,
         coalesce(d.to_airport_iata_code, 'unknown') AS to_airport_iata_code,
         d.bay, coalesce(b.bay_type, 'Remote') AS bay_type, ac.body_type, CAST(d.tm AS BIGINT) AS turnaround_min
  FROM d
  LEFT JOIN ac ON ac.ac_key = CASE WHEN d.airport = 22 THEN 'R:' || replace(d.aircraft_registration_arrival, '-', '')
                                   ELSE 'H:' || d.aircraft END
  LEFT JOIN bays b ON b.airport_id = d.airport AND b.name = d.bay
)
SELECT * FROM visits WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
