-- Daily distinct visits on time or delayed per side, block time against estimate or schedule.
WITH visits AS (
  SELECT flight_pk, any_value(airport_code) AS airport, any_value(airline) AS airline, any_value(sta) AS sta,
         any_value(std) AS std, any_value(on_block_time) AS on_block_time, any_value(off_block_time) AS off_block_time,
         any_value(mgt) AS mgt, any_value(eta) AS eta, any_value(etd) AS etd,
         any_value(sensor_ata) AS sensor_ata, any_value(sensor_atd) AS sensor_atd
  FROM turn_activity GROUP BY flight_pk
), turns AS (
  SELECT flight_pk, airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, airline,
         CASE WHEN on_block_time IS NOT NULL AND off_block_time IS NOT NULL
                   AND CAST(on_block_time AS DATE) = CAST(off_block_time AS DATE) THEN 'same_day'
              WHEN CAST(std AS DATE) = CAST(sta AS DATE) + 1 AND date_sub('minute', sta, std) <= mgt THEN 'overnight'
         END AS reason
  FROM visits
), judged AS (
  SELECT airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day, flight_pk, 'A' AS side,
         CASE WHEN coalesce(on_block_time, sensor_ata) <= coalesce(eta, sta) THEN 'Ontime' ELSE 'Delay' END AS status
  FROM visits
  UNION ALL
  SELECT airport, CAST(coalesce(on_block_time, sta) AS DATE), flight_pk, 'D',
         CASE WHEN coalesce(etd, std) <= coalesce(off_block_time, sensor_atd) THEN 'Ontime' ELSE 'Delay' END
  FROM visits
)
SELECT airport, day, side, status, CAST(count(DISTINCT flight_pk) AS BIGINT) AS visits FROM judged GROUP BY ALL
