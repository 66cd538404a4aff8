-- Mean stored daily service shares of airport 4 over the whole period and over bays.
WITH tmpl AS (
  SELECT w.profile_key, op AS operation, w.log_id, w.entity, w.aircraft_group,
         TRY_CAST(json_extract(w.config, '$."' || op || '".start') AS DOUBLE) AS start_offset,
         json_extract_string(w.config, '$."' || op || '".refs') AS refs,
         TRY_CAST(json_extract(w.config, '$."' || op || '".end') AS DOUBLE) AS end_offset,
         json_extract_string(w.config, '$."' || op || '".refe') AS refe
  FROM (SELECT profile_key, arg_min(log_id, log_id) AS log_id, arg_min(entity, log_id) AS entity,
               arg_min(aircraft_group, log_id) AS aircraft_group, arg_min(config, log_id) AS config
        FROM pts_config GROUP BY profile_key) w,
       (SELECT unnest(json_keys(w.config)) AS op WHERE json_valid(w.config))
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type, arg_min(aircraft_type, hexcode) AS aircraft_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type, aircraft_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type, aircraft_type FROM aircraft)
  GROUP BY ac_key
), v0 AS (
  SELECT f.log_id AS flight_pk, f.operation_unit AS airport, f.airline, f.flight_number_departure,
         f.to_airport_iata_code, f.bay, coalesce(b.bay_type, 'Remote') AS bay_type,
         coalesce(CASE WHEN f.operation_unit IN (4, 13) THEN 'Domestic' ELSE f.flight_type END, 'all') AS flight_type,
         coalesce(CASE WHEN t = 'Bombardier' THEN 'Turboprop' ELSE t END, 'unknown') AS body_type,
         CASE WHEN f.to_airport_iata_code IN ('HYD','DEL','BLR','BOM','PNQ','CCU','MAA') THEN 'Metro' ELSE 'Non-Metro' END AS destination_class,
         split_part(ac_type, '-', 1) AS aircraft_group,
         f.on_block_time, f.etd, f.off_block_time
  FROM (SELECT f.*, upper(substr(trim(ac.body_type), 1, 1)) || lower(substr(trim(ac.body_type), 2)) AS t,
               ac.aircraft_type AS ac_type
        FROM flights f LEFT JOIN ac ON ac.ac_key = CASE WHEN f.operation_unit = 22
                 THEN 'R:' || replace(f.aircraft_registration_arrival, '-', '') ELSE 'H:' || f.aircraft END) f
  LEFT JOIN bays b ON b.airport_id = f.operation_unit AND b.name = f.bay
  WHERE f.on_block_time IS NOT NULL
), v AS (
  SELECT *, lower(airport || '_all_' || body_type || '_' || flight_type || '_' || bay_type || '_all') AS profile_key FROM v0
), svc AS (
  SELECT DISTINCT log_id, flight_pk, operation_name AS operation, f_log_date, t_log_date FROM equip_logs
  WHERE assigned = 1 AND f_log_date IS NOT NULL AND t_log_date IS NOT NULL AND flight_pk IS NOT NULL
    AND operation_name NOT IN ('ETT', 'PCA', 'CAR', 'PCG') AND NOT starts_with(operation_name, 'ac:')
    AND (duration > 30 OR operation_name IN ('CHO', 'CHF'))
), rows AS (
  SELECT s.*, v.* EXCLUDE (flight_pk), t.start_offset, t.refs, t.end_offset, t.refe
  FROM svc s JOIN v USING (flight_pk)
  LEFT JOIN tmpl t ON t.profile_key = v.profile_key AND t.operation = s.operation
  WHERE NOT coalesce(t.refs = 'A' AND t.start_offset > 0 AND s.f_log_date < v.on_block_time, false)
    AND (v.etd IS NOT NULL OR v.off_block_time IS NOT NULL)
), spans AS (
  SELECT flight_pk, operation, any_value(airport) AS airport, any_value(profile_key) AS profile_key,
         any_value(start_offset) AS start_offset, any_value(refs) AS refs, any_value(end_offset) AS end_offset,
         any_value(refe) AS refe, arg_min(f_log_date, (f_log_date, log_id)) AS actual_start,
         arg_min(t_log_date, (f_log_date, log_id)) AS own_end, max(t_log_date) AS last_end,
         any_value(airline) AS airline, any_value(flight_number_departure) AS flight_number_departure,
         any_value(to_airport_iata_code) AS to_airport_iata_code, any_value(bay) AS bay,
         any_value(bay_type) AS bay_type, any_value(flight_type) AS flight_type, any_value(body_type) AS body_type,
         any_value(destination_class) AS destination_class, any_value(aircraft_group) AS aircraft_group,
         any_value(on_block_time) AS on_block_time, any_value(etd) AS etd, any_value(off_block_time) AS off_block_time
  FROM rows GROUP BY flight_pk, operation
), spans2 AS (
  SELECT *, epoch_us(last_end - actual_start) / 60e6 AS span_min FROM spans
), expected AS (
  SELECT *,
    CASE refs WHEN 'A' THEN on_block_time WHEN 'D' THEN coalesce(etd, off_block_time) END
      + to_microseconds(CAST(round(start_offset * 60e6) AS BIGINT)) AS expected_start,
    CASE refe WHEN 'A' THEN on_block_time WHEN 'D' THEN coalesce(etd, off_block_time) END
      + to_microseconds(CAST(round(end_offset * 60e6) AS BIGINT)) AS expected_end
  FROM spans2
), status AS (
  SELECT *, CASE WHEN expected_start <= actual_start THEN 'WithinPTS' ELSE 'Delayed' END AS start_status,
         CASE WHEN expected_end <= own_end THEN 'WithinPTS' ELSE 'Delayed' END AS end_status,
         CASE WHEN expected_duration_min <= span_min THEN 'WithinPTS' ELSE 'Delayed' END AS duration_status,
         CAST(on_block_time AS DATE) AS day
  FROM (SELECT *, CASE WHEN refs || '-' || refe IN ('A-A', 'A-D', 'D-D')
                       THEN epoch_us(expected_end - expected_start) / 60e6 END AS expected_duration_min
        FROM expected)
), m AS (
  SELECT *, 'start' AS measure, start_status AS st FROM status
  UNION ALL SELECT *, 'end', end_status FROM status
  UNION ALL SELECT *, 'duration', duration_status FROM status
)
, shares AS (
  SELECT airport, day, bay_type, flight_type, body_type, destination_class, operation, bay, measure, status,
         n, 100.0 * n / sum(n) OVER (PARTITION BY airport, day, bay_type, flight_type, body_type, destination_class, operation, bay, measure) AS p
  FROM (SELECT airport, day, bay_type, flight_type, body_type, destination_class, operation, bay, measure, st AS status,
               count(*) AS n FROM m
        GROUP BY airport, day, bay_type, flight_type, body_type, destination_class, operation, bay, measure, st)
)
SELECT bay_type, flight_type, body_type, destination_class, operation, measure, status,
       round_even(avg(n), 1) AS mean_n, round_even(avg(round_even(p, 2)), 1) AS mean_pct
FROM shares WHERE airport = 4
GROUP BY bay_type, flight_type, body_type, destination_class, operation, measure, status
