-- Valid flight visits after trimming text and turning missing-value markers into NULL.
WITH c AS (
  SELECT
       log_id,
       r_key,
       operation_unit,
       CASE WHEN lower(trim(airline)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(airline) END AS airline,
       CASE WHEN lower(trim(flight_number_arrival)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(flight_number_arrival) END AS flight_number_arrival,
       CASE WHEN lower(trim(flight_number_departure)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(flight_number_departure) END AS flight_number_departure,
       CASE WHEN lower(trim(flight_type)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(flight_type) END AS flight_type,
       CASE WHEN lower(trim(aircraft)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(aircraft) END AS aircraft,
       CASE WHEN lower(trim(aircraft_registration_arrival)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(aircraft_registration_arrival) END AS aircraft_registration_arrival,
       CASE WHEN lower(trim(from_airport_iata_code)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(from_airport_iata_code) END AS from_airport_iata_code,
       CASE WHEN lower(trim(to_airport_iata_code)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(to_airport_iata_code) END AS to_airport_iata_code,
       CASE WHEN lower(trim(terminal_arrival)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(terminal_arrival) END AS terminal_arrival,
       CASE WHEN lower(trim(bay)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(bay) END AS bay,
       CASE WHEN lower(trim(allocated_bay)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(allocated_bay) END AS allocated_bay,
       CASE WHEN lower(trim(belt)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(belt) END AS belt,
       CASE WHEN lower(trim(runway_arrival)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(runway_arrival) END AS runway_arrival,
       CASE WHEN lower(trim(runway_departure)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(runway_departure) END AS runway_departure,
       sta,
       std,
       eta,
       etd,
       ata,
       atd,
       sensor_ata,
       sensor_atd,
       on_block_time,
       off_block_time,
       belt_first_bag,
       belt_last_bag,
       passenger_count_arrival,
       passenger_count_departure,
       CASE WHEN lower(trim(delay_code)) IN ('', 'none', 'nan', 'nat') THEN NULL ELSE trim(delay_code) END AS delay_code
  FROM flights
)
SELECT *, CAST(coalesce(on_block_time, sta, std) AS DATE) AS day FROM c
WHERE operation_unit IN (4, 13, 22, 31)
  AND coalesce(sta, std, on_block_time, off_block_time) IS NOT NULL
