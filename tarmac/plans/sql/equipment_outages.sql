-- Time out of service until 1 April 2024: an outage lasts from the first 0 after a 1 to the next 1.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY dev_id ORDER BY created, audit_id) AS n
  FROM equipment_audit WHERE category = 'service' AND status IN (0, 1) AND created < TIMESTAMP '2024-04-01'
), outages AS (
  SELECT a.dev_id, a.created AS s, a.unserviceable_for,
         coalesce((SELECT min(b.created) FROM a b WHERE b.dev_id = a.dev_id AND b.n > a.n AND b.status = 1),
                  TIMESTAMP '2024-04-01') AS e
  FROM a WHERE a.status = 0 AND NOT EXISTS (SELECT 1 FROM a b WHERE b.dev_id = a.dev_id AND b.n = a.n - 1 AND b.status = 0)
), pieces AS (
  SELECT dev_id, d::DATE AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e, unserviceable_for
  FROM outages, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS u(d)
  WHERE least(e, d + INTERVAL 1 DAY) > greatest(s, d)
), services AS (
  SELECT DISTINCT log_id, dev_id, f_log_date FROM equip_logs WHERE lower(trim(type)) = 'service'
), during AS (
  SELECT p.dev_id, p.day, count(*) AS services FROM pieces p JOIN services x ON x.dev_id = p.dev_id
                                                                         AND p.s <= x.f_log_date AND x.f_log_date < p.e
  GROUP BY p.dev_id, p.day
), daily AS (
  SELECT day, dev_id, sum(date_diff('microsecond', s, e)) / 3600000000.0 AS out_hours, count(*) AS outages,
         last(unserviceable_for ORDER BY s) AS reason
  FROM pieces GROUP BY day, dev_id
)
SELECT day, dev_id, out_hours, outages,
       CASE WHEN lower(trim(reason)) NOT IN ('', 'none', 'nan') THEN reason END AS reason, coalesce(services, 0) AS services
FROM daily LEFT JOIN during USING (day, dev_id)
