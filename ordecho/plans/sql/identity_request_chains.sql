-- Re-order chains: a request starts a chain when first in its identity or its rounded gap exceeds 30 days.
WITH named AS (
    SELECT id, created_at, lower(patient_first_name) AS f, lower(patient_last_name) AS l, patient_dob, product_id
    FROM requests
    WHERE coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
), seq AS (
    SELECT *, lag(created_at) OVER w AS prev_created_at,
           row_number() OVER w AS idx
    FROM named
    WINDOW w AS (PARTITION BY f, l, patient_dob, product_id ORDER BY created_at, id)
), marked AS (
    SELECT *, CASE WHEN prev_created_at IS NULL
                     OR (epoch_us(created_at) - epoch_us(prev_created_at) + 43200000000) // 86400000000 > 30
                   THEN 1 ELSE 0 END AS starts
    FROM seq
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY f, l, patient_dob, product_id ORDER BY idx
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no
    FROM marked
)
SELECT id,
       first_value(id) OVER c AS chain_id,
       CAST(row_number() OVER c AS BIGINT) AS chain_position,
       CAST(count(*) OVER (PARTITION BY f, l, patient_dob, product_id, chain_no) AS BIGINT) AS chain_size,
       first_value(created_at) OVER c AS chain_start,
       max(created_at) OVER (PARTITION BY f, l, patient_dob, product_id, chain_no) AS chain_end
FROM numbered
WINDOW c AS (PARTITION BY f, l, patient_dob, product_id, chain_no ORDER BY idx)
