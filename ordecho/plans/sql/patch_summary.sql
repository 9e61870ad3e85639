-- Per first-pass duplicate of 2024-02-15: kit-transfer patches (exact endpoint) and the lowest patch id.
WITH recent AS (
    SELECT *,
           max(created_at) OVER grp AS last_created_date,
           coalesce((epoch_us(created_at) - epoch_us(lag(created_at) OVER seq) + 43200000000) // 86400000000, 0)
               AS diff_date
    FROM requests
    WHERE created_at > TIMESTAMPTZ '2024-01-16 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-02-16 00:00:00+00'
      AND coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
    WINDOW grp AS (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob, product_id),
           seq AS (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob, product_id
                   ORDER BY created_at, id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob,
                                          product_id) AS ct
    FROM recent WHERE diff_date <= 30
), candidates AS (
    SELECT id FROM counted WHERE ct > 1 AND CAST(timezone('UTC', last_created_date) AS DATE) = DATE '2024-02-15'
)
SELECT c.id AS order_request_id,
       CAST(coalesce(sum(CASE WHEN p.created_by_endpoint = '/sales/transfer-kits/' THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS tkpc_ct,
       min(p.id) AS first_patch_id
FROM candidates c LEFT JOIN patches p ON p.order_request_id = c.id
GROUP BY c.id
