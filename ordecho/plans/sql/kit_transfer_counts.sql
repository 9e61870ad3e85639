-- Per request: patches from the kit-transfer endpoint (exact match) and all patches.
SELECT r.id,
       CAST(coalesce(sum(CASE WHEN p.created_by_endpoint = '/sales/transfer-kits/' THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS transfer_patches,
       CAST(count(p.id) AS BIGINT) AS patches
FROM requests r LEFT JOIN patches p ON p.order_request_id = r.id
GROUP BY r.id
