-- Daily distinct visits and devices per equipment, airline, body type, bay type, ownership and category.
SELECT airport_code AS airport, CAST(coalesce(on_block_time, sta) AS DATE) AS day,
       CASE WHEN equipment IS NULL OR trim(equipment) = '' THEN operation_name ELSE trim(equipment) END AS equipment,
       airline, body_type, bay_type, ownership_category, equipment_category,
       CAST(count(DISTINCT flight_pk) AS BIGINT) AS visits, CAST(count(DISTINCT dev_id) AS BIGINT) AS devices
FROM turn_activity GROUP BY ALL
