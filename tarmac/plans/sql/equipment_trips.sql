-- Trips per device type and hour under the coach, baggage-tractor and default rules.
WITH rows AS (
  SELECT operation_unit AS airport, CAST(f_log_date AS DATE) AS day, hour(f_log_date) AS hour,
         substr(split_part(dev_id, '_', 3), 2) AS device_type, lower(trim(type)) AS t,
         coalesce(starts_with(f_ref_id, 'PickUp'), false) AS fp,
         coalesce(starts_with(t_ref_id, 'PickUp'), false) AS tp,
         coalesce(starts_with(f_ref_id, 'Drop'), false) AS fd,
         coalesce(starts_with(t_ref_id, 'Drop'), false) AS td,
         operation_name, assigned, duration
  FROM (SELECT DISTINCT * FROM equip_logs)
)
SELECT airport, day, CAST(hour AS INTEGER) AS hour, device_type,
       CAST(count(*) FILTER (WHERE CASE
         WHEN device_type = 'COA' THEN t = 'movement' AND (fp <> tp OR fd <> td)
         WHEN device_type = 'ETT' THEN coalesce(operation_name IN ('BBF','BBL','FTD','LTD','ITD','BBI'), false)
         ELSE coalesce(assigned = 1 AND duration > 30, false) END) AS BIGINT) AS trips
FROM rows GROUP BY ALL
