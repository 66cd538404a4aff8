-- Minutes from on-block to first and last bag and whether the delivery limits were met.
WITH f AS (
  SELECT log_id, operation_unit AS airport, on_block_time, belt_first_bag, belt_last_bag,
         CASE WHEN terminal_arrival IN ('', 'None', 'nan') THEN NULL ELSE terminal_arrival END AS terminal_arrival,
         CASE WHEN belt IN ('', 'None', 'nan') THEN NULL ELSE belt END AS belt,
         CASE WHEN flight_number_arrival IN ('', 'None', 'nan') THEN NULL ELSE flight_number_arrival END AS flight_number_arrival,
         CASE WHEN flight_type IN ('', 'None', 'nan') THEN NULL ELSE flight_type END AS flight_type
  FROM flights
), m AS (
  SELECT *, CAST(floor(date_diff('second', on_block_time, belt_first_bag) / 60.0) AS BIGINT) AS first_bag_min,
            CAST(floor(date_diff('second', on_block_time, belt_last_bag) / 60.0) AS BIGINT) AS last_bag_min
  FROM f
  WHERE on_block_time IS NOT NULL AND belt_first_bag IS NOT NULL AND belt_last_bag IS NOT NULL
    AND belt IS NOT NULL AND flight_number_arrival IS NOT NULL
)
SELECT log_id, airport, CAST(on_block_time AS DATE) AS day, terminal_arrival, belt, flight_number_arrival,
       flight_type, first_bag_min, last_bag_min,
       CASE WHEN first_bag_min <= 10 AND last_bag_min <= 25 THEN 'Met' ELSE 'Not Met' END AS sla_flat,
       CASE WHEN coalesce(flight_type = 'Domestic', false)
            THEN CASE WHEN first_bag_min <= 10 AND last_bag_min <= 30 THEN 'Met' ELSE 'Not Met' END
            ELSE CASE WHEN first_bag_min <= 15 AND last_bag_min <= 40 THEN 'Met' ELSE 'Not Met' END
       END AS sla_by_type
FROM m
