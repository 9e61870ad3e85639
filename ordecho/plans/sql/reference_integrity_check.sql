-- Rows whose references resolve to nothing, per link the report follows.
SELECT 'patch_without_request' AS "check", CAST(count(*) AS BIGINT) AS bad_rows FROM patches p
    WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.id = p.order_request_id)
UNION ALL SELECT 'patch_author_missing', CAST(count(*) AS BIGINT) FROM patches p
    WHERE p.created_by_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.created_by_id)
UNION ALL SELECT 'request_product_missing', CAST(count(*) AS BIGINT) FROM requests r
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id)
UNION ALL SELECT 'request_clinic_missing', CAST(count(*) AS BIGINT) FROM requests r
    WHERE r.clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics c WHERE c.id = r.clinic_id)
UNION ALL SELECT 'setting_vendor_missing', CAST(count(*) AS BIGINT) FROM clinic_emr_settings s
    WHERE NOT EXISTS (SELECT 1 FROM emr_vendors v WHERE v.id = s.emr_vendor_id)
UNION ALL SELECT 'order_without_request', CAST(count(*) AS BIGINT) FROM lab_orders o
    WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.uuid = o.order_request_uuid)
UNION ALL SELECT 'kit_order_missing', CAST(count(*) AS BIGINT) FROM kits k
    WHERE k.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lab_orders o WHERE o.id = k.order_id)
UNION ALL SELECT 'sample_kit_missing', CAST(count(*) AS BIGINT) FROM samples s
    WHERE s.orderkit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kits k WHERE k.id = s.orderkit_id)
