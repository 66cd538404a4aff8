-- Distinct speeding devices and events per hour of day.
SELECT airport, CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(count(DISTINCT dev_id) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS events
FROM violations WHERE lower(trim(type)) = 'overspeed' GROUP BY ALL
