-- Daily rounded mean turnaround for visits with full block and runway times.
WITH f AS (
  SELECT log_id, operation_unit AS airport, on_block_time, off_block_time,
         CASE WHEN airline IN ('', 'None', 'nan') THEN NULL ELSE airline END AS airline, CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type,
         CASE WHEN from_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE from_airport_iata_code END AS from_airport_iata_code, CASE WHEN to_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE to_airport_iata_code END AS to_airport_iata_code,
         CASE WHEN bay IN ('', 'None', 'nan') THEN NULL ELSE bay END AS bay, CASE WHEN aircraft IN ('', 'None', 'nan') THEN NULL ELSE aircraft END AS aircraft, CASE WHEN aircraft_registration_arrival IN ('', 'None', 'nan') THEN NULL ELSE aircraft_registration_arrival END AS aircraft_registration_arrival
  FROM flights
  WHERE on_block_time IS NOT NULL AND off_block_time IS NOT NULL AND ata IS NOT NULL AND atd IS NOT NULL
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
)
SELECT f.airport, CAST(f.on_block_time AS DATE) AS day, f.airline,
       CASE WHEN f.airport IN (4, 13) THEN 'Domestic' ELSE f.flight_type END AS flight_type,
       CASE WHEN f.from_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS origin_class,
       CASE WHEN f.to_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS destination_class,
       coalesce(b.bay_type, 'Remote') AS bay_type, ac.body_type,
       CAST(count(*) AS BIGINT) AS flights,
       round_even(avg(date_sub('minute', f.on_block_time, f.off_block_time)), 0) AS mean_min
FROM f
LEFT JOIN ac ON ac.ac_key = CASE WHEN f.airport = 22 THEN 'R:' || replace(f.aircraft_registration_arrival, '-', '')
                                 ELSE 'H:' || f.aircraft END
LEFT JOIN bays b ON b.airport_id = f.airport AND b.name = f.bay
GROUP BY ALL
