-- Distinct speeding devices per device type and in total.
WITH o AS (
  SELECT airport, CAST(start_time AS DATE) AS day, dev_id,
         substr(split_part(dev_id, '_', 3), 2) AS device_type
  FROM violations WHERE lower(trim(type)) = 'overspeed'
)
SELECT airport, day, device_type, CAST(count(DISTINCT dev_id) AS BIGINT) AS devices FROM o GROUP BY ALL
UNION ALL
SELECT airport, day, 'All', CAST(count(DISTINCT dev_id) AS BIGINT) FROM o GROUP BY ALL
