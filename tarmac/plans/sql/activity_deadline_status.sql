-- Each service row with side, flight, filled times, deadline and Ontime/Delay status.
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
)
SELECT log_id, flight_pk, airport, day, airline, side, flight, operation_name, activity_name,
       actual_start, actual_end, expected_start, expected_end, actual_effective, deadline, status
FROM s
