-- First-pass duplicates of 2024-02-15: drop rows whose gap exceeds 30 days,
-- count the rest per identity, keep groups of two or more closing on the date.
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
    FROM recent
    WHERE diff_date <= 30
)
SELECT id, patient_first_name, patient_last_name, patient_dob, product_id, created_at, last_created_date,
       diff_date, ct
FROM counted
WHERE ct > 1 AND CAST(timezone('UTC', last_created_date) AS DATE) = DATE '2024-02-15'
