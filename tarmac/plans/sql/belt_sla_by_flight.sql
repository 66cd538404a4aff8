-- Visits meeting or missing the by-type bag limits per arrival flight number.
WITH f AS (
  SELECT operation_unit AS airport, on_block_time, belt_first_bag, belt_last_bag,
         CASE WHEN belt IN ('', 'None', 'nan') THEN NULL ELSE belt END AS belt,
         CASE WHEN flight_number_arrival IN ('', 'None', 'nan') THEN NULL ELSE flight_number_arrival END AS flight_number_arrival,
         CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type
  FROM flights
), m AS (
  SELECT *, floor(date_diff('second', on_block_time, belt_first_bag) / 60.0) AS fb,
            floor(date_diff('second', on_block_time, belt_last_bag) / 60.0) AS lb
  FROM f
  WHERE on_block_time IS NOT NULL AND belt_first_bag IS NOT NULL AND belt_last_bag IS NOT NULL
    AND belt IS NOT NULL AND flight_number_arrival IS NOT NULL
), s AS (
  SELECT *, CASE WHEN coalesce(flight_type = 'Domestic', false)
                 THEN CASE WHEN fb <= 10 AND lb <= 30 THEN 'Met' ELSE 'Not Met' END
                 ELSE CASE WHEN fb <= 15 AND lb <= 40 THEN 'Met' ELSE 'Not Met' END END AS status
  FROM m
)
SELECT airport, flight_number_arrival, status, CAST(count(*) AS BIGINT) AS flights,
       round_even(avg(fb), 0) AS mean_first_bag_min, round_even(avg(lb), 0) AS mean_last_bag_min
FROM s GROUP BY ALL
