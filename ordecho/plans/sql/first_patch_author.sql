-- Per request id in the change log: the lowest patch id, its author and the author's email.
WITH firsts AS (
    SELECT order_request_id, min(id) AS first_patch_id FROM patches GROUP BY order_request_id
)
SELECT f.order_request_id, f.first_patch_id, p.created_by_id, u.email
FROM firsts f JOIN patches p ON p.id = f.first_patch_id
LEFT JOIN users u ON u.id = p.created_by_id
