-- Flights of 2024 matched to an active handler mapping by airline name or carrier code.
WITH f AS (
  SELECT log_id, operation_unit,
    CASE WHEN airline IN ('', 'None', 'nan') THEN NULL ELSE airline END AS airline,
    CASE WHEN flight_number_arrival IN ('', 'None', 'nan') THEN NULL ELSE flight_number_arrival END AS flight_number_arrival,
    CASE WHEN flight_number_departure IN ('', 'None', 'nan') THEN NULL ELSE flight_number_departure END AS flight_number_departure,
    CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type,
    CASE WHEN from_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE from_airport_iata_code END AS from_airport_iata_code,
    CASE WHEN to_airport_iata_code IN ('', 'None', 'nan') THEN NULL ELSE to_airport_iata_code END AS to_airport_iata_code,
    sta, std, on_block_time, off_block_time, passenger_count_arrival, passenger_count_departure,
    CASE WHEN delay_code IN ('', 'None', 'nan') THEN NULL ELSE delay_code END AS delay_code,
    CASE WHEN bay IN ('', 'None', 'nan') THEN NULL ELSE bay END AS bay
  FROM flights WHERE sta >= TIMESTAMP '2024-01-01' AND sta < TIMESTAMP '2025-01-01'
), h AS (
  SELECT * FROM airline_handlers WHERE status = 1 AND is_deleted = 0 AND airline_deleted = 0
)
SELECT DISTINCT f.log_id, h.airline_id, f.airline, f.flight_number_arrival, f.flight_number_departure, f.flight_type,
       f.from_airport_iata_code, f.to_airport_iata_code, f.sta, f.std, f.on_block_time, f.off_block_time,
       f.passenger_count_arrival, f.passenger_count_departure, f.delay_code, f.bay
FROM f JOIN h ON h.airport_id = f.operation_unit
  AND (h.airline_name = f.airline
       OR h.flight_code = split_part(coalesce(f.flight_number_arrival, f.flight_number_departure), ' ', 1))
