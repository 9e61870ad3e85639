-- Requests detection can never report, one row per reason.
SELECT id, 'no_first_name' AS reason FROM requests WHERE coalesce(patient_first_name, '') = ''
UNION ALL
SELECT id, 'no_last_name' FROM requests WHERE coalesce(patient_last_name, '') = ''
UNION ALL
SELECT id, 'unknown_product' FROM requests r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id)
