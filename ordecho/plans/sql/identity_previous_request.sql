-- Every named request with the previous request of its identity (all time) and the rounded gap.
WITH named AS (
    SELECT id, created_at, lower(patient_first_name) AS f, lower(patient_last_name) AS l, patient_dob, product_id
    FROM requests
    WHERE coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
), seq AS (
    SELECT id, created_at,
           count(*) OVER (PARTITION BY f, l, patient_dob, product_id) AS identity_size,
           lag(id) OVER w AS prev_id, lag(created_at) OVER w AS prev_created_at
    FROM named
    WINDOW w AS (PARTITION BY f, l, patient_dob, product_id ORDER BY created_at, id)
)
SELECT id, CAST(identity_size AS BIGINT) AS identity_size, prev_id, prev_created_at,
       CAST((epoch_us(created_at) - epoch_us(prev_created_at) + 43200000000) // 86400000000 AS BIGINT) AS gap_days
FROM seq
