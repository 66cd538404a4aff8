-- Daily mean taxi-in and taxi-out per bay, airline, flight pair and terminal.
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
)
SELECT airport, day, bay, airline, flight_number_arrival, flight_number_departure, terminal,
       CAST(count(*) AS BIGINT) AS flights, round_even(avg(taxi_in), 1) AS mean_taxi_in,
       round_even(avg(taxi_out), 1) AS mean_taxi_out
FROM taxi GROUP BY ALL
