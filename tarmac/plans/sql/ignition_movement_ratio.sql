-- Daily share of engine time spent moving per device, with distance travelled.
WITH agg AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, dev_id,
         coalesce(sum(duration) FILTER (WHERE lower(trim(type)) = 'ig_on'), 0) AS on_s,
         coalesce(sum(duration) FILTER (WHERE lower(trim(type)) = 'movement'), 0) AS mv_s,
         coalesce(sum(leg_size) FILTER (WHERE lower(trim(type)) = 'movement' AND leg_size < 10000), 0) AS m
  FROM (SELECT DISTINCT * FROM equip_logs)
  WHERE lower(trim(type)) IN ('ig_on', 'movement')
  GROUP BY ALL
)
SELECT airport, day, dev_id, on_s / 3600.0 AS ignition_hours, mv_s / 3600.0 AS moving_hours,
       CASE WHEN on_s + mv_s <> 0 THEN round_even(mv_s / (on_s + mv_s), 2) * 100.0 END AS moving_pct,
       m / 1000.0 AS km
FROM agg
