-- Visits per first-bag hour, quarter-hour slot and belt, trimmed at three sample deviations.
WITH f AS (
  SELECT * FROM flights
  WHERE on_block_time IS NOT NULL AND belt_first_bag IS NOT NULL AND belt_last_bag IS NOT NULL
    AND belt IS NOT NULL
), e AS (
  SELECT DISTINCT log_id, airport, day, hour, terminal, belt, slot FROM (
    SELECT log_id, operation_unit AS airport, CAST(belt_first_bag AS DATE) AS day,
           hour(belt_first_bag) AS hour,
           CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1'
                ELSE terminal_arrival END AS terminal, belt,
           unnest([belt_first_bag, belt_last_bag]) AS bag
    FROM f
  ) x, LATERAL (SELECT CASE CAST(floor(minute(bag) / 15) AS INTEGER) WHEN 0 THEN '00 - 15'
                WHEN 1 THEN '15 - 30' WHEN 2 THEN '30 - 45' ELSE '45 - 00' END AS slot)
), cells AS (
  SELECT airport, day, hour, terminal, slot, belt, count(DISTINCT log_id) AS flights FROM e GROUP BY ALL
), w AS (
  SELECT e.*, c.flights,
         avg(c.flights) OVER (PARTITION BY e.airport, e.day) AS mu,
         stddev_samp(c.flights) OVER (PARTITION BY e.airport, e.day) AS sd
  FROM e JOIN cells c USING (airport, day, hour, terminal, slot, belt)
)
SELECT DISTINCT airport, day, CAST(hour AS INTEGER) AS hour, terminal, slot, belt, CAST(flights AS BIGINT) AS flights
FROM w WHERE sd IS NOT NULL AND abs(flights - mu) <= 3 * sd
