-- Per request: converted, order count and order -> kit -> sample chain rows (NULL without orders).
WITH chain AS (
    SELECT o.order_request_uuid AS uuid, count(DISTINCT o.id) AS orders, count(*) AS rows_
    FROM lab_orders o LEFT JOIN kits k ON k.order_id = o.id LEFT JOIN samples s ON s.orderkit_id = k.id
    GROUP BY o.order_request_uuid
)
SELECT r.id, coalesce(c.orders, 0) > 0 AS converted, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders,
       CAST(c.rows_ AS BIGINT) AS sample_chain_rows
FROM requests r LEFT JOIN chain c ON c.uuid = r.uuid
