-- Delay codes and reasons in use, with how often each appears on flights and on services.
WITH codes AS (
  SELECT 'f' AS src, delay_code FROM flights WHERE delay_code IS NOT NULL
  UNION ALL SELECT 't', delay_code FROM turn_activity WHERE delay_code IS NOT NULL
), split AS (
  SELECT src, trim(split_part(delay_code, '-', 1)) AS code,
         CASE WHEN contains(delay_code, '-') THEN trim(substr(delay_code, strpos(delay_code, '-') + 1)) END AS reason
  FROM codes
)
SELECT code, reason, CAST(count(*) FILTER (WHERE src = 'f') AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE src = 't') AS BIGINT) AS service_rows
FROM split GROUP BY ALL
