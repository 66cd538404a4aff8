-- Ground services of 2024 performed for airlines with an active handler mapping at the airport.
WITH codes AS (
  SELECT DISTINCT airport_id AS airport, flight_code AS airline_code FROM airline_handlers
  WHERE status = 1 AND is_deleted = 0 AND airline_deleted = 0
), o AS (
  SELECT logid, flight_pk, airport,
    CASE WHEN airline_code IN ('', 'None', 'nan') THEN NULL ELSE airline_code END AS airline_code,
    CASE WHEN arrival_flight IN ('', 'None', 'nan') THEN NULL ELSE arrival_flight END AS arrival_flight,
    CASE WHEN departure_flight IN ('', 'None', 'nan') THEN NULL ELSE departure_flight END AS departure_flight,
    CASE WHEN devid IN ('', 'None', 'nan') THEN NULL ELSE devid END AS devid,
    CASE WHEN operation_code IN ('', 'None', 'nan') THEN NULL ELSE operation_code END AS operation_code,
    CASE WHEN operation_name IN ('', 'None', 'nan') THEN NULL ELSE operation_name END AS operation_name,
    CASE WHEN operation_status IN ('', 'None', 'nan') THEN NULL ELSE operation_status END AS operation_status,
    CASE WHEN operator_id IN ('', 'None', 'nan') THEN NULL ELSE operator_id END AS operator_id,
    CASE WHEN operator_name IN ('', 'None', 'nan') THEN NULL ELSE operator_name END AS operator_name,
    schedule_start_time, schedule_end_time, actual_start_time, actual_end_time, delay_duration
  FROM turn_operations
  WHERE schedule_start_time >= TIMESTAMP '2024-01-01' AND schedule_start_time < TIMESTAMP '2025-01-01'
)
SELECT logid, flight_pk, airport, airline_code, arrival_flight, departure_flight, devid, operation_code, operation_name,
       upper(substr(trim(operation_status), 1, 1)) || lower(substr(trim(operation_status), 2)) AS operation_status,
       operator_id, operator_name, schedule_start_time, schedule_end_time, actual_start_time, actual_end_time,
       delay_duration
FROM o WHERE (airport, airline_code) IN (SELECT (airport, airline_code) FROM codes)
