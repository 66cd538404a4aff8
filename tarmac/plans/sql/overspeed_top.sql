-- Top five equipment types by speeding events per airport and day.
WITH master AS (SELECT DISTINCT dev_id, equipment FROM equipment),
per_type AS (
  SELECT v.airport, CAST(v.start_time AS DATE) AS day, m.equipment, count(*) AS events
  FROM violations v LEFT JOIN master m USING (dev_id)
  WHERE lower(trim(v.type)) = 'overspeed' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airport, day ORDER BY events DESC, equipment ASC NULLS LAST) AS rank
  FROM per_type
)
SELECT airport, day, CAST(rank AS INTEGER) AS rank, equipment, CAST(events AS BIGINT) AS events
FROM ranked WHERE rank <= 5
