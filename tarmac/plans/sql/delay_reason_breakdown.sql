-- Daily distinct delayed arrival flights per delay code and reason, airline and aircraft dimensions.
SELECT airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, airline, flight_type, bay_type,
       body_type, aircraft_type, trim(split_part(delay_code, '-', 1)) AS code,
       CASE WHEN contains(delay_code, '-') THEN trim(substr(delay_code, strpos(delay_code, '-') + 1)) END AS reason,
       CAST(count(DISTINCT arrival_flight) AS BIGINT) AS flights
FROM turn_activity WHERE delay_code IS NOT NULL GROUP BY ALL
