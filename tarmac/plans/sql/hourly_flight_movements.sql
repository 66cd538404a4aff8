-- Arrivals per on-block hour beside departures per off-block hour.
WITH arr AS (
  SELECT operation_unit AS airport, CAST(on_block_time AS DATE) AS day,
         hour(on_block_time) AS hour, count(*) AS arrivals
  FROM flights WHERE on_block_time IS NOT NULL GROUP BY ALL
), dep AS (
  SELECT operation_unit AS airport, CAST(off_block_time AS DATE) AS day,
         hour(off_block_time) AS hour, count(*) AS departures
  FROM flights WHERE off_block_time IS NOT NULL GROUP BY ALL
)
SELECT airport, day, CAST(hour AS INTEGER) AS hour, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(coalesce(departures, 0) AS BIGINT) AS departures
FROM arr LEFT JOIN dep USING (airport, day, hour)
