-- Daily Ontime/Delay share of flights per airline, aircraft dimensions and side, one vote per flight number.
WITH t AS (SELECT *, coalesce(end_type, 'A') AS side FROM turn_activity),
n AS (
  SELECT log_id, flight_pk, airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, airline,
         side, CASE side WHEN 'A' THEN arrival_flight WHEN 'D' THEN departure_flight END AS flight,
         operation_name, activity_name,
         coalesce(activity_start_time, activity_end_time + to_minutes(CASE WHEN side = 'D' THEN -1 ELSE 1 END)) AS actual_start,
         coalesce(activity_end_time, activity_start_time + to_minutes(CASE WHEN side = 'D' THEN -1 ELSE 1 END)) AS actual_end,
         coalesce(expected_start_time, expected_end_time + to_minutes(CASE WHEN side = 'D' THEN -1 ELSE 1 END)) AS expected_start,
         coalesce(expected_end_time, expected_start_time + to_minutes(CASE WHEN side = 'D' THEN -1 ELSE 1 END)) AS expected_end,
         coalesce(activity_end_time, activity_start_time) AS actual_effective,
         coalesce(expected_end_time, expected_start_time) AS expected_effective,
         flight_type, bay_type, body_type, aircraft_type, delay_code, end_type
  FROM t
), s AS (
  SELECT *, CASE WHEN actual_effective <= deadline THEN 'Ontime' ELSE 'Delay' END AS status
  FROM (SELECT *, max(expected_effective) OVER (PARTITION BY flight_pk, side) AS deadline FROM n)
), visits AS (
  SELECT flight_pk, any_value(airport_code) AS airport, any_value(airline) AS airline, any_value(sta) AS sta,
         any_value(std) AS std, any_value(on_block_time) AS on_block_time, any_value(off_block_time) AS off_block_time,
         any_value(mgt) AS mgt, any_value(eta) AS eta, any_value(etd) AS etd,
         any_value(sensor_ata) AS sensor_ata, any_value(sensor_atd) AS sensor_atd
  FROM turn_activity GROUP BY flight_pk
), turns AS (
  SELECT flight_pk, airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, airline,
         CASE WHEN on_block_time IS NOT NULL AND off_block_time IS NOT NULL
                   AND CAST(on_block_time AS DATE) = CAST(off_block_time AS DATE) THEN 'same_day'
              WHEN CAST(std AS DATE) = CAST(sta AS DATE) + 1 AND date_sub('minute', sta, std) <= mgt THEN 'overnight'
         END AS reason
  FROM visits
), sel AS (SELECT * FROM s WHERE flight_pk IN (SELECT flight_pk FROM turns WHERE reason IS NOT NULL)),
votes AS (
  SELECT airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, flight, CASE WHEN bool_or(dd) THEN 'Delay' WHEN bool_or(oo) THEN 'Ontime' ELSE 'Delay' END AS status
  FROM (
    SELECT *, coalesce(status = 'Delay' AND prev = 'Delay', false) AS dd,
              coalesce(status = 'Ontime' AND prev = 'Ontime', false) AS oo
    FROM (SELECT *, lag(status) OVER (PARTITION BY airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, flight ORDER BY actual_effective NULLS LAST, operation_name, log_id) AS prev
          FROM sel)
  ) GROUP BY airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, flight
)
SELECT airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, status, CAST(flights AS BIGINT) AS flights,
       CAST(sum(flights) OVER (PARTITION BY airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side) AS BIGINT) AS total,
       round_even(100.0 * flights / sum(flights) OVER (PARTITION BY airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side), 2) AS pct
FROM (SELECT airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, status, count(*) AS flights FROM votes GROUP BY airport, day, airline, flight_type, bay_type, body_type, aircraft_type, side, status)
