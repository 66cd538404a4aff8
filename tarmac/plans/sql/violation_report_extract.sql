-- Violation detail of 2024 with sentinel operator, flight and operation values blanked.
WITH master AS (SELECT DISTINCT dev_id, equipment FROM equipment)
SELECT v.violation_id, v.dev_id, m.equipment,
       upper(substr(trim(v.type), 1, 1)) || lower(substr(trim(v.type), 2)) AS violation_type, v.airport,
       v.start_time, v.end_time, v.start_location, v.end_location, v.speed_limit, v.actual_speed,
       CASE WHEN v.operator_name IS NULL OR lower(trim(v.operator_name)) IN ('nan', 'none', '') THEN '' ELSE v.operator_name END AS operator_name,
       v.supervisor,
       CASE WHEN v.flight_no IS NULL OR lower(trim(v.flight_no)) IN ('nan', 'none', '') THEN '' ELSE v.flight_no END AS flight_no,
       CASE WHEN v.operation_name IS NULL OR lower(trim(v.operation_name)) IN ('nan', 'none', '') THEN '' ELSE v.operation_name END AS operation_name
FROM violations v LEFT JOIN master m USING (dev_id)
WHERE v.start_time >= TIMESTAMP '2024-01-01' AND v.start_time < TIMESTAMP '2025-01-01'
