-- Active ground equipment with decoded category, ownership and serviceability labels.
SELECT DISTINCT dev_id, short_dev_name, equipment, asset_tag_no, operation_unit, entity,
       CASE equipment_category WHEN 1 THEN 'Motorized' WHEN 2 THEN 'Non-Motorized' ELSE CAST(equipment_category AS VARCHAR) END AS category,
       CASE ownership_category WHEN 1 THEN 'Own' WHEN 2 THEN 'Leased' ELSE CAST(ownership_category AS VARCHAR) END AS ownership,
       CASE serviceable WHEN 0 THEN 'Unserviceable' WHEN 1 THEN 'Serviceable' ELSE CAST(serviceable AS VARCHAR) END AS serviceability,
       CASE WHEN comments IN ('', 'None', 'nan') THEN NULL ELSE comments END AS comments,
       CASE WHEN unserviceable_for IN ('', 'None', 'nan') THEN NULL ELSE unserviceable_for END AS unserviceable_for,
       last_maintenance_done, next_maintenance_due
FROM equipment WHERE status = 1 AND NOT contains(dev_id, 'MOBILE') AND NOT contains(dev_id, 'OTHER')
