-- Re-orders per product and rounded gap (days) to the previous request of the same identity.
WITH named AS (
    SELECT id, created_at, lower(patient_first_name) AS f, lower(patient_last_name) AS l, patient_dob, product_id
    FROM requests
    WHERE coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
), seq AS (
    SELECT product_id, created_at, lag(created_at) OVER w AS prev_created_at
    FROM named
    WINDOW w AS (PARTITION BY f, l, patient_dob, product_id ORDER BY created_at, id)
)
SELECT product_id,
       CAST((epoch_us(created_at) - epoch_us(prev_created_at) + 43200000000) // 86400000000 AS BIGINT) AS gap_days,
       CAST(count(*) AS BIGINT) AS reorders
FROM seq WHERE prev_created_at IS NOT NULL
GROUP BY 1, 2
