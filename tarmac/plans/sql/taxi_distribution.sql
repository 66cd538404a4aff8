-- Two-minute histograms of taxi-in and taxi-out per terminal and for the whole airport.
WITH base AS (
  SELECT log_id, operation_unit AS airport, CAST(on_block_time AS DATE) AS day, airline,
         terminal_arrival, bay, flight_number_arrival, flight_number_departure,
         CAST(date_sub('minute', CASE WHEN operation_unit IN (4, 13) THEN sensor_ata ELSE ata END,
                       on_block_time) AS DOUBLE) AS tin,
         CAST(date_sub('minute', off_block_time,
                       CASE WHEN operation_unit IN (4, 13) THEN sensor_atd ELSE atd END) AS DOUBLE) AS tout
  FROM flights WHERE on_block_time IS NOT NULL
), imp AS (
  SELECT *, coalesce(tin, round_even(avg(tin) OVER (PARTITION BY airport, day), 1)) AS taxi_in,
            coalesce(tout, round_even(avg(tout) OVER (PARTITION BY airport, day), 1)) AS taxi_out,
            CASE WHEN terminal_arrival IS NULL THEN 'DISABLED' WHEN terminal_arrival IN ('1C', '1D') THEN 'T1'
                 ELSE terminal_arrival END AS terminal
  FROM base
), st AS (
  SELECT *, avg(taxi_out) OVER (PARTITION BY airport, day) AS mu,
            stddev_samp(taxi_out) OVER (PARTITION BY airport, day) AS sd
  FROM imp WHERE terminal NOT IN ('F', 'X', 'Z')
), taxi AS (
  SELECT * FROM st WHERE sd IS NOT NULL AND taxi_out IS NOT NULL AND abs(taxi_out - mu) <= 3 * sd
), vals AS (
  SELECT airport, day, 'in' AS direction, terminal, taxi_in AS v FROM taxi WHERE taxi_in IS NOT NULL
  UNION ALL SELECT airport, day, 'out', terminal, taxi_out FROM taxi WHERE taxi_out IS NOT NULL
  UNION ALL SELECT airport, day, 'in', 'ALL', taxi_in FROM taxi WHERE taxi_in IS NOT NULL
  UNION ALL SELECT airport, day, 'out', 'ALL', taxi_out FROM taxi WHERE taxi_out IS NOT NULL
), binned AS (
  SELECT *, greatest(CAST(ceil((v - min(v) OVER g) / 2.0) AS BIGINT) - 1, 0) AS b, min(v) OVER g AS m
  FROM vals WINDOW g AS (PARTITION BY airport, day, direction, terminal)
), counts AS (
  SELECT airport, day, direction, terminal, m, b, count(*) AS n FROM binned GROUP BY ALL
), tops AS (
  SELECT airport, day, direction, terminal, m, max(b) AS top FROM counts GROUP BY ALL
), spine AS (
  SELECT airport, day, direction, terminal, m, unnest(range(0, top + 1)) AS b FROM tops
)
SELECT s.airport, s.day, s.direction, s.terminal, s.m + s.b * 2.0 AS bin_lo, s.m + (s.b + 1) * 2.0 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS flights
FROM spine s LEFT JOIN counts c USING (airport, day, direction, terminal, m, b)
