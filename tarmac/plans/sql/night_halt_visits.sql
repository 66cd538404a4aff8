-- Night-halt classification of each serviced visit on scheduled and actual basis.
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
)
SELECT flight_pk, airport, airline, CAST(date_sub('minute', sta, std) AS BIGINT) AS ground_sched_min,
       CAST(date_sub('minute', on_block_time, off_block_time) AS BIGINT) AS ground_actual_min, mgt,
       coalesce(CAST(std AS DATE) = CAST(sta AS DATE) + 1 AND date_sub('minute', sta, std) > mgt, false) AS night_halt_sched,
       coalesce(CAST(off_block_time AS DATE) = CAST(on_block_time AS DATE) + 1
                AND date_sub('minute', on_block_time, off_block_time) > mgt, false) AS night_halt_actual
FROM visits
