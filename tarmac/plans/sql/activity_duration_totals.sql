-- Summed actual and expected service minutes per airline, flight, stand and aircraft type, and operation.
SELECT airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, airline, arrival_flight,
       departure_flight, bay_type, flight_type, body_type, operation_name, CAST(count(*) AS BIGINT) AS row_count,
       sum(epoch_us(activity_end_time - activity_start_time) / 60e6) AS total_actual_min,
       sum(epoch_us(expected_end_time - expected_start_time) / 60e6) AS total_expected_min
FROM turn_activity GROUP BY ALL
