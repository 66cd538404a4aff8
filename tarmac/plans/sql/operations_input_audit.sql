-- Rows that each rule could check and rows that break it.
SELECT 'no_visit' AS rule, 'equip_logs' AS table_name, count(flight_pk) AS checked,
       count(*) FILTER (flight_pk NOT IN (SELECT log_id FROM flights WHERE log_id IS NOT NULL)) AS broken FROM equip_logs
UNION ALL
SELECT 'no_visit' AS rule, 'turn_activity' AS table_name, count(flight_pk) AS checked,
       count(*) FILTER (flight_pk NOT IN (SELECT log_id FROM flights WHERE log_id IS NOT NULL)) AS broken FROM turn_activity
UNION ALL
SELECT 'no_visit' AS rule, 'turn_operations' AS table_name, count(flight_pk) AS checked,
       count(*) FILTER (flight_pk NOT IN (SELECT log_id FROM flights WHERE log_id IS NOT NULL)) AS broken FROM turn_operations
UNION ALL
SELECT 'no_visit' AS rule, 'shift_assignments' AS table_name, count(flight_pk) AS checked,
       count(*) FILTER (flight_pk NOT IN (SELECT log_id FROM flights WHERE log_id IS NOT NULL)) AS broken FROM shift_assignments
UNION ALL
SELECT 'no_device', 'equip_logs', count(*) FILTER (dev_id <> 'BLOCK'),
       count(*) FILTER (dev_id <> 'BLOCK' AND dev_id NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM equip_logs
UNION ALL
SELECT 'no_device', 'turn_activity', count(*) FILTER (dev_id <> 'BLOCK'),
       count(*) FILTER (dev_id <> 'BLOCK' AND dev_id NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM turn_activity
UNION ALL
SELECT 'no_device', 'turn_operations', count(*) FILTER (devid <> 'BLOCK'),
       count(*) FILTER (devid <> 'BLOCK' AND devid NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM turn_operations
UNION ALL
SELECT 'no_device', 'shift_assignments', count(*) FILTER (dev_id <> 'BLOCK'),
       count(*) FILTER (dev_id <> 'BLOCK' AND dev_id NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM shift_assignments
UNION ALL
SELECT 'no_device', 'violations', count(*) FILTER (dev_id <> 'BLOCK'),
       count(*) FILTER (dev_id <> 'BLOCK' AND dev_id NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM violations
UNION ALL
SELECT 'no_device', 'equipment_audit', count(*) FILTER (dev_id <> 'BLOCK'),
       count(*) FILTER (dev_id <> 'BLOCK' AND dev_id NOT IN (SELECT dev_id FROM equipment WHERE dev_id IS NOT NULL)) FROM equipment_audit
UNION ALL
SELECT 'reversed', 'flights', count(*) FILTER (on_block_time IS NOT NULL AND off_block_time IS NOT NULL), count(*) FILTER (off_block_time < on_block_time) FROM flights
UNION ALL
SELECT 'reversed', 'equip_logs', count(*) FILTER (f_log_date IS NOT NULL AND t_log_date IS NOT NULL), count(*) FILTER (t_log_date < f_log_date) FROM equip_logs
UNION ALL
SELECT 'reversed', 'turn_activity', count(*) FILTER (activity_start_time IS NOT NULL AND activity_end_time IS NOT NULL), count(*) FILTER (activity_end_time < activity_start_time) FROM turn_activity
UNION ALL
SELECT 'reversed', 'turn_operations', count(*) FILTER (actual_start_time IS NOT NULL AND actual_end_time IS NOT NULL), count(*) FILTER (actual_end_time < actual_start_time) FROM turn_operations
UNION ALL
SELECT 'reversed', 'violations', count(*) FILTER (start_time IS NOT NULL AND end_time IS NOT NULL), count(*) FILTER (end_time < start_time) FROM violations
UNION ALL
SELECT 'late', 'equip_logs', count(*) FILTER (s_log_date IS NOT NULL AND f_log_date IS NOT NULL),
       count(*) FILTER (s_log_date > f_log_date + INTERVAL 24 HOUR) FROM equip_logs
UNION ALL
SELECT 'copy', 'equip_logs', count(log_id), count(log_id) - count(DISTINCT log_id) FROM equip_logs
UNION ALL
SELECT 'copy', 'equipment', count(dev_id), count(dev_id) - count(DISTINCT dev_id) FROM equipment
