-- Actual stand occupancy per visit and day from repaired block times, clipped to each day.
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
), r AS (
  SELECT *, coalesce(on_block_time, ata, sensor_ata, sta) AS s_on,
            coalesce(off_block_time, atd, sensor_atd, std) AS s_off0
  FROM f WHERE bay IS NOT NULL
), r2 AS (
  SELECT *, CASE WHEN epoch_us(s_off0) - epoch_us(s_on) >= 172800000000
                 THEN coalesce(CASE WHEN sensor_atd > s_on THEN sensor_atd END, CASE WHEN atd > s_on THEN atd END, s_off0)
                 ELSE s_off0 END AS s_off
  FROM r
), clipped AS (
SELECT x.log_id, CAST(x.d AS DATE) AS day, x.airport, x.bay,
       CASE WHEN x.terminal_arrival IS NULL THEN 'DISABLED' WHEN x.terminal_arrival IN ('1C', '1D') THEN 'T1'
            ELSE x.terminal_arrival END AS terminal,
       x.flight_type, ac.body_type,
       CASE WHEN x.s_on > x.d + INTERVAL 1 SECOND THEN x.s_on ELSE x.d + INTERVAL 1 SECOND END AS stay_start,
       CASE WHEN x.s_off < x.d + INTERVAL 86399 SECOND THEN x.s_off ELSE x.d + INTERVAL 86399 SECOND END AS stay_end
FROM (SELECT *, unnest(generate_series(CAST(CAST(s_on AS DATE) AS TIMESTAMP),
                                       CAST(CAST(greatest(s_on, s_off) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
      FROM (SELECT * FROM r2 WHERE s_on IS NOT NULL AND s_off IS NOT NULL)) x
LEFT JOIN ac ON ac.ac_key = CASE WHEN x.airport = 22 THEN 'R:' || replace(x.aircraft_registration_arrival, '-', '')
                                 ELSE 'H:' || x.aircraft END
), stays AS (
  SELECT *, epoch_us(stay_end - stay_start) / 60e6 AS stay_min FROM clipped WHERE stay_end > stay_start
), buffered AS (
  SELECT *, epoch_us(stay_start - coalesce(lag(stay_end) OVER w, CAST(day AS TIMESTAMP) + INTERVAL 1 SECOND)) / 60e6 AS buffer_min,
         CASE WHEN lead(log_id) OVER w IS NULL
              THEN epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 86399 SECOND - stay_end) / 60e6 END AS tail_min,
         lead(stay_start) OVER w AS next_start
  FROM stays WINDOW w AS (PARTITION BY airport, day, bay ORDER BY stay_start, log_id)
), resolved AS (
  SELECT log_id, day, airport, bay, terminal, flight_type, body_type, stay_start, stay_end,
         epoch_us(stay_end - stay_start) / 60e6 AS stay_min
  FROM (SELECT * EXCLUDE (stay_end), CASE WHEN next_start < stay_end THEN next_start ELSE stay_end END AS stay_end
        FROM buffered)
  WHERE stay_end > stay_start AND NOT (airport = 22 AND terminal IN ('F', 'X', 'Z'))
)
SELECT log_id, day, airport, bay, terminal, flight_type, body_type, stay_start, stay_end, stay_min FROM stays
