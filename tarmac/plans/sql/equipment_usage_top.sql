-- Daily top five equipment types by summed visit counts.
WITH b AS (
  SELECT airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day,
         CASE WHEN equipment IS NULL OR trim(equipment) = '' THEN operation_name ELSE trim(equipment) END AS equipment,
         airline, body_type, bay_type, ownership_category, equipment_category, count(DISTINCT flight_pk) AS visits
  FROM turn_activity GROUP BY ALL
), u AS (SELECT airport, day, equipment, sum(visits) AS usage FROM b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY airport, day ORDER BY usage DESC, equipment) AS rank FROM u)
SELECT airport, day, CAST(rank AS INTEGER) AS rank, equipment, CAST(usage AS BIGINT) AS usage FROM r WHERE rank <= 5
