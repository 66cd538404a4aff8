-- Daily share of service starts and ends on time per operation, each against its own expected time.
WITH j AS (
  SELECT airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, operation_name,
         'start' AS endpoint,
         CASE WHEN expected_start_time <= activity_start_time THEN 'Ontime' ELSE 'Delay' END AS status
  FROM turn_activity
  UNION ALL
  SELECT airport_code, CAST(coalesce(on_block_time, sta) AS DATE), operation_name, 'end',
         CASE WHEN expected_end_time <= activity_end_time THEN 'Ontime' ELSE 'Delay' END
  FROM turn_activity
)
SELECT airport, day, operation_name, endpoint, status, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY airport, day, operation_name, endpoint) AS BIGINT) AS total,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY airport, day, operation_name, endpoint), 2) AS pct
FROM (SELECT airport, day, operation_name, endpoint, status, count(*) AS n FROM j GROUP BY airport, day, operation_name, endpoint, status)
