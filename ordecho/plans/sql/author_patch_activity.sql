-- Change-log volume per author; NULL authors form one row.
SELECT a.created_by_id, u.email, a.patches, a.transfer_patches, a.requests, a.first_created_at, a.last_created_at
FROM (
    SELECT created_by_id,
           CAST(count(*) AS BIGINT) AS patches,
           CAST(sum(CASE WHEN created_by_endpoint = '/sales/transfer-kits/' THEN 1 ELSE 0 END) AS BIGINT)
               AS transfer_patches,
           CAST(count(DISTINCT order_request_id) AS BIGINT) AS requests,
           min(created_at) AS first_created_at, max(created_at) AS last_created_at
    FROM patches GROUP BY created_by_id
) a LEFT JOIN users u ON u.id = a.created_by_id
