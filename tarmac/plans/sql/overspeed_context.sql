-- For each speeding event the last begun activity of its device that was not over.
WITH activity AS (
  SELECT DISTINCT log_id, dev_id, lower(trim(type)) AS type, flight_pk, flight_no, operation_name, f_log_date, t_log_date
  FROM equip_logs WHERE lower(trim(type)) IN ('service', 'movement')
), matched AS (
  SELECT v.*, a.log_id AS activity_log_id, a.type AS activity_type, a.flight_pk, a.flight_no AS a_flight,
         a.operation_name AS a_operation,
         row_number() OVER (PARTITION BY v.number ORDER BY a.f_log_date DESC NULLS LAST, a.log_id DESC) AS place
  FROM (SELECT *, row_number() OVER () AS number FROM violations WHERE lower(trim(type)) = 'overspeed') v
  LEFT JOIN activity a ON a.dev_id = v.dev_id AND a.f_log_date <= v.start_time AND v.start_time < a.t_log_date
)
SELECT violation_id, dev_id, airport, start_time, actual_speed - speed_limit AS over_kmh, activity_log_id, activity_type,
       flight_pk, CASE WHEN lower(flight_no) NOT IN ('', 'none', 'nan') THEN flight_no ELSE a_flight END AS flight_no,
       CASE WHEN lower(operation_name) NOT IN ('', 'none', 'nan') THEN operation_name ELSE a_operation END AS operation_name
FROM matched WHERE place = 1
