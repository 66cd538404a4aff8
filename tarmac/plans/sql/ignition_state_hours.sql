-- Daily engine-on and engine-off hours of motorised devices, with open states
-- running to the latest receive time and clipped to 00:00:00-23:59:59 windows.
WITH as_of AS (SELECT max(s_log_date) AS t FROM equip_logs),
devices AS (SELECT DISTINCT dev_id, operation_unit AS airport FROM equipment WHERE equipment_category = 1),
rows AS (
  SELECT l.*, d.airport, lower(trim(l.type)) AS state,
         row_number() OVER (PARTITION BY l.dev_id ORDER BY l.f_log_date DESC, l.log_id DESC) AS recency
  FROM (SELECT DISTINCT * FROM equip_logs) l JOIN devices d USING (dev_id)
  WHERE lower(trim(l.type)) IN ('ig_on', 'ig_off')
),
ends AS (
  SELECT airport, dev_id, state, f_log_date,
         CASE WHEN recency = 1 AND activity_completed = 0 THEN (SELECT t FROM as_of) ELSE t_log_date END AS stop
  FROM rows
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(f_log_date AS DATE)) FROM rows),
                                     (SELECT CAST(t AS DATE) FROM as_of), INTERVAL 1 DAY)) AS DATE) AS day
),
clipped AS (
  SELECT e.airport, d.day, e.dev_id, e.state,
         epoch_us(least(e.stop, CAST(d.day AS TIMESTAMP) + INTERVAL 86399 SECOND))
         - epoch_us(greatest(e.f_log_date, CAST(d.day AS TIMESTAMP))) AS us
  FROM ends e JOIN days d
    ON e.stop IS NOT NULL
   AND d.day BETWEEN CAST(e.f_log_date AS DATE) AND CAST(e.stop AS DATE)
)
SELECT airport, day, dev_id,
       coalesce(sum(us) FILTER (WHERE state = 'ig_on'), 0) / 1e6 / 3600.0 AS on_hours,
       coalesce(sum(us) FILTER (WHERE state = 'ig_off'), 0) / 1e6 / 3600.0 AS off_hours
FROM clipped WHERE us > 0
GROUP BY ALL
