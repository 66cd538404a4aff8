-- Planned stand occupancy per visit and day, clipped to each day.
WITH f AS (
  SELECT log_id, r_key, operation_unit AS airport, CASE WHEN bay IN ('', 'None', 'nan') THEN NULL ELSE bay END AS bay, CASE WHEN allocated_bay IN ('', 'None', 'nan') THEN NULL ELSE allocated_bay END AS allocated_bay, CASE WHEN terminal_arrival IN ('', 'None', 'nan') THEN NULL ELSE terminal_arrival END AS terminal_arrival,
         CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type, CASE WHEN aircraft IN ('', 'None', 'nan') THEN NULL ELSE aircraft END AS aircraft, CASE WHEN aircraft_registration_arrival IN ('', 'None', 'nan') THEN NULL ELSE aircraft_registration_arrival END AS aircraft_registration_arrival,
         on_block_time, ata, sensor_ata, sta, off_block_time, atd, sensor_atd, std
  FROM flights
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
), sched_in AS (
  SELECT f.* REPLACE (coalesce(CASE WHEN f.airport = 22 THEN f.allocated_bay ELSE p.psta END, f.bay) AS bay),
         CASE WHEN epoch_us(f.std) - epoch_us(f.sta) >= 86400000000 AND f.sensor_atd IS NOT NULL
              THEN f.sensor_atd ELSE f.std END AS s_end
  FROM f LEFT JOIN bay_plans p USING (r_key)
), sched_clipped AS (
SELECT x.log_id, CAST(x.d AS DATE) AS day, x.airport, x.bay,
       CASE WHEN x.terminal_arrival IS NULL THEN 'DISABLED' WHEN x.terminal_arrival IN ('1C', '1D') THEN 'T1'
            ELSE x.terminal_arrival END AS terminal,
       x.flight_type, ac.body_type,
       CASE WHEN x.sta > x.d + INTERVAL 1 SECOND THEN x.sta ELSE x.d + INTERVAL 1 SECOND END AS stay_start,
       CASE WHEN x.s_end < x.d + INTERVAL 86399 SECOND THEN x.s_end ELSE x.d + INTERVAL 86399 SECOND END AS stay_end
FROM (SELECT *, unnest(generate_series(CAST(CAST(sta AS DATE) AS TIMESTAMP),
                                       CAST(CAST(greatest(sta, s_end) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
      FROM (SELECT * FROM sched_in WHERE bay IS NOT NULL AND sta IS NOT NULL AND std IS NOT NULL)) x
LEFT JOIN ac ON ac.ac_key = CASE WHEN x.airport = 22 THEN 'R:' || replace(x.aircraft_registration_arrival, '-', '')
                                 ELSE 'H:' || x.aircraft END
), sched AS (
  SELECT *, epoch_us(stay_end - stay_start) / 60e6 AS stay_min FROM sched_clipped WHERE stay_end > stay_start
)
SELECT log_id, day, airport, bay, terminal, flight_type, body_type, stay_start, stay_end, stay_min FROM sched
