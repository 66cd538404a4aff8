-- Distinct flights served per device and per device type, per airport and day.
WITH served AS (
  SELECT DISTINCT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         substr(split_part(dev_id, '_', 3), 2) AS device_type, flight_pk
  FROM equip_logs
  WHERE assigned = 1 AND duration >= 30 AND operation_name IS DISTINCT FROM 'PCG'
    AND dev_id <> 'BLOCK' AND flight_pk IN (SELECT log_id FROM flights)
), per_dev AS (
  SELECT airport, day, dev_id, device_type, count(DISTINCT flight_pk) AS flights
  FROM served GROUP BY ALL
), per_type AS (
  SELECT airport, day, device_type, count(DISTINCT flight_pk) AS type_flights
  FROM served GROUP BY ALL
), master AS (SELECT DISTINCT dev_id, equipment FROM equipment)
SELECT d.airport, d.day, d.dev_id, d.device_type, m.equipment,
       CAST(d.flights AS BIGINT) AS flights, CAST(t.type_flights AS BIGINT) AS type_flights
FROM per_dev d JOIN per_type t USING (airport, day, device_type)
LEFT JOIN master m USING (dev_id)
