-- One staged on-time-performance fact row per visit with an on-block time.
WITH f AS (
  SELECT log_id, operation_unit AS airport, on_block_time, off_block_time, sta, std,
         CASE WHEN airline IN ('', 'None', 'nan') THEN NULL ELSE airline END AS airline,
         CASE WHEN flight_number_arrival IN ('', 'None', 'nan') THEN NULL ELSE flight_number_arrival END AS flight_number_arrival,
         CASE WHEN flight_number_departure IN ('', 'None', 'nan') THEN NULL ELSE flight_number_departure END AS flight_number_departure,
         CASE WHEN terminal_arrival IN ('', 'None', 'nan') THEN NULL ELSE terminal_arrival END AS terminal_arrival,
         CASE WHEN from_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE from_airport_iata_code END AS from_code,
         CASE WHEN to_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE to_airport_iata_code END AS to_code
  FROM flights WHERE on_block_time IS NOT NULL
)
SELECT airport, CAST(on_block_time AS DATE) AS day, log_id, airline, flight_number_arrival, flight_number_departure,
       CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1'
            ELSE terminal_arrival END AS terminal,
       CASE WHEN from_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS origin_class,
       CASE WHEN to_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS destination_class,
       CASE WHEN length(flight_number_arrival) = 6 THEN 'Narrow' ELSE 'TurboProp' END AS body_guess,
       CASE WHEN on_block_time > sta THEN 0 ELSE 1 END AS a0,
       CASE WHEN on_block_time > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
       CASE WHEN off_block_time > std THEN 0 ELSE 1 END AS d0,
       CASE WHEN off_block_time > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15,
       CAST(hour(on_block_time) AS INTEGER) AS arr_hour, CAST(hour(off_block_time) AS INTEGER) AS dep_hour,
       CAST(weekofyear(CAST(on_block_time AS DATE)) AS INTEGER) AS iso_week,
       CAST(month(on_block_time) AS INTEGER) AS month
FROM f
