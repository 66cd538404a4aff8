-- Per visit, whether the actual ground time was no longer than scheduled.
WITH f AS (
  SELECT *, operation_unit AS airport,
         CASE WHEN operation_unit = 22 THEN 'R:' || replace(aircraft_registration_arrival, '-', '')
              ELSE 'H:' || aircraft END AS ac_key
  FROM flights WHERE on_block_time IS NOT NULL
), ac AS (
  SELECT ac_key, arg_min(body_type, hexcode) AS body_type FROM (
    SELECT 'H:' || hexcode AS ac_key, hexcode, body_type FROM aircraft
    UNION ALL SELECT 'R:' || replace(reg_no, '-', ''), hexcode, body_type FROM aircraft)
  GROUP BY ac_key
), fte AS (
  SELECT log_id, airport, CAST(on_block_time AS DATE) AS day, airline,
         CASE WHEN t = 'Bombardier' THEN 'Turboprop' ELSE t END AS body_type,
         date_sub('minute', on_block_time, off_block_time) AS actual_min,
         date_sub('minute', sta, std) AS scheduled_min
  FROM (SELECT f.*, upper(substr(trim(ac.body_type), 1, 1)) || lower(substr(trim(ac.body_type), 2)) AS t
        FROM f LEFT JOIN ac USING (ac_key))
)
SELECT log_id, airport, day, airline, body_type, CAST(actual_min AS BIGINT) AS actual_min,
       CAST(scheduled_min AS BIGINT) AS scheduled_min,
       CASE WHEN actual_min <= scheduled_min THEN 1 ELSE 0 END AS faster
FROM fte
