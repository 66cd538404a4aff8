-- Daily Ontime/Delay share of activities per activity name, aircraft dimensions and side.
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
), latest AS (
  SELECT flight_pk, operation_name, side, airport, day, airline, flight, activity_name, latest_start, latest_end,
         status, row_count, flight_type, bay_type, body_type, aircraft_type
  FROM (
    SELECT *, max(actual_start) OVER g AS latest_start, max(actual_end) OVER g AS latest_end,
           count(*) OVER g AS row_count,
           row_number() OVER (PARTITION BY flight_pk, operation_name, side
                              ORDER BY actual_effective NULLS LAST, log_id) AS rn
    FROM s WINDOW g AS (PARTITION BY flight_pk, operation_name, side)
  ) WHERE rn = 1
)
SELECT airport, day, activity_name, flight_type, bay_type, body_type, aircraft_type, side, status, CAST(activities AS BIGINT) AS activities,
       CAST(sum(activities) OVER (PARTITION BY airport, day, activity_name, flight_type, bay_type, body_type, aircraft_type, side) AS BIGINT) AS total,
       round_even(100.0 * activities / sum(activities) OVER (PARTITION BY airport, day, activity_name, flight_type, bay_type, body_type, aircraft_type, side), 2) AS pct
FROM (SELECT airport, day, activity_name, flight_type, bay_type, body_type, aircraft_type, side, status, count(*) AS activities FROM latest GROUP BY airport, day, activity_name, flight_type, bay_type, body_type, aircraft_type, side, status)
