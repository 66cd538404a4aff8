-- Chains of late arrivals after late departures of the same aircraft.
WITH v AS (
  SELECT log_id, operation_unit AS airport, on_block_time, off_block_time, sta, std,
         CASE WHEN lower(trim(aircraft)) NOT IN ('', 'none', 'nan') THEN lower(trim(aircraft)) END AS tail
  FROM flights WHERE on_block_time IS NOT NULL
), p AS (
  SELECT *, lag(off_block_time) OVER w AS prev_off, lag(std) OVER w AS prev_std,
         row_number() OVER (ORDER BY tail, on_block_time, log_id) AS n
  FROM v WINDOW w AS (PARTITION BY tail ORDER BY on_block_time, log_id)
), c AS (
  SELECT *, coalesce(tail IS NOT NULL AND on_block_time > sta + INTERVAL 15 MINUTE AND prev_off > prev_std + INTERVAL 15 MINUTE
                     AND on_block_time >= prev_off AND on_block_time <= prev_off + INTERVAL 24 HOUR, FALSE) AS carried
  FROM p
), g AS (
  SELECT *, max(CASE WHEN NOT carried THEN n END) OVER (ORDER BY n ROWS UNBOUNDED PRECEDING) AS root FROM c
)
SELECT g.log_id, g.airport, g.on_block_time, g.carried,
       CASE WHEN g.carried THEN least(date_diff('microsecond', g.sta, g.on_block_time),
                                      date_diff('microsecond', g.prev_std, g.prev_off)) / 60000000.0 ELSE 0.0 END AS carried_min,
       r.log_id AS root_log_id, r.airport AS root_airport, g.n - g.root + 1 AS position,
       count(*) OVER (PARTITION BY g.root) AS chain_visits
FROM g JOIN p r ON r.n = g.root
