-- Punctuality flags per visit on block-time basis and on runway basis.
WITH f AS (
  SELECT log_id, operation_unit AS airport, sta, std, on_block_time AS ab, off_block_time AS db,
         coalesce(ata, sensor_ata) AS ar, coalesce(atd, sensor_atd) AS dr
  FROM flights
)
SELECT log_id, airport,
  CASE WHEN ab > sta THEN 0 ELSE 1 END AS a0,
  CASE WHEN ab > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS a15,
  CASE WHEN db > std THEN 0 ELSE 1 END AS d0,
  CASE WHEN db > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS d15,
  CASE WHEN ar > sta THEN 0 ELSE 1 END AS r_a0,
  CASE WHEN ar > sta + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS r_a15,
  CASE WHEN dr > std THEN 0 ELSE 1 END AS r_d0,
  CASE WHEN dr > std + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS r_d15
FROM f
