-- Busy time per device and day: day pieces joined into spells where they overlap or touch.
WITH rows AS (
  SELECT DISTINCT dev_id, f_log_date AS s, t_log_date AS e FROM equip_logs
  WHERE lower(trim(type)) IN ('service', 'movement') AND t_log_date > f_log_date AND dev_id <> 'BLOCK'
), pieces AS (
  SELECT dev_id, d::DATE AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
  FROM rows, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS u(d)
  WHERE least(e, d + INTERVAL 1 DAY) > greatest(s, d)
), marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY dev_id, day ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM pieces
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY dev_id, day ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS spell FROM marked
), spells AS (
  SELECT dev_id, day, min(s) AS s, max(e) AS e FROM numbered GROUP BY dev_id, day, spell
), gaps AS (
  SELECT *, date_diff('microsecond', lag(e) OVER (PARTITION BY dev_id, day ORDER BY s), s) / 60000000.0 AS idle FROM spells
)
SELECT day, dev_id, substr(split_part(dev_id, '_', 3), 2) AS device_type,
       sum(date_diff('microsecond', s, e)) / 3600000000.0 AS busy_hours, count(*) AS spells, max(idle) AS longest_idle_min
FROM gaps GROUP BY day, dev_id
