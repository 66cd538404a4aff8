-- Rows and first start of each service in the three records.
WITH records AS (
  SELECT 'telemetry' AS record, flight_pk, operation_name AS operation, f_log_date AS start
  FROM (SELECT DISTINCT log_id, flight_pk, operation_name, f_log_date FROM equip_logs WHERE lower(trim(type)) = 'service')
  UNION ALL SELECT 'activity', flight_pk, operation_name, activity_start_time FROM turn_activity
  UNION ALL SELECT 'operator', flight_pk, operation_code, actual_start_time FROM turn_operations
), counted AS (
  SELECT flight_pk, operation,
         count(*) FILTER (record = 'telemetry') AS telemetry_rows, count(*) FILTER (record = 'activity') AS activity_rows,
         count(*) FILTER (record = 'operator') AS operator_rows,
         min(start) FILTER (record = 'telemetry') AS telemetry_start, min(start) FILTER (record = 'activity') AS activity_start,
         min(start) FILTER (record = 'operator') AS operator_start
  FROM records WHERE flight_pk IS NOT NULL AND operation IS NOT NULL GROUP BY flight_pk, operation
)
SELECT flight_pk, operation, flight_pk IN (SELECT log_id FROM flights WHERE log_id IS NOT NULL) AS in_schedule,
       telemetry_rows, activity_rows, operator_rows, telemetry_start, activity_start, operator_start,
       CASE WHEN (telemetry_start IS NOT NULL)::INT + (activity_start IS NOT NULL)::INT + (operator_start IS NOT NULL)::INT > 1
            THEN date_diff('microsecond', least(telemetry_start, activity_start, operator_start),
                           greatest(telemetry_start, activity_start, operator_start)) / 60000000.0 END AS start_spread_min
FROM counted
