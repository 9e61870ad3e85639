-- Named requests in the 30-day lookback of 2024-02-15 with each identity
-- group's newest time and the rounded gap (days) to the previous request.
SELECT id, uuid, patient_first_name, patient_last_name, patient_dob, product_id, clinic_id, created_at,
       accession_id, requisition_number, barcode, order_flow,
       max(created_at) OVER grp AS last_created_date,
       coalesce((epoch_us(created_at) - epoch_us(lag(created_at) OVER seq) + 43200000000) // 86400000000, 0)
           AS diff_date
FROM requests
WHERE created_at > TIMESTAMPTZ '2024-01-16 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-02-16 00:00:00+00'
  AND coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
WINDOW grp AS (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob, product_id),
       seq AS (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob, product_id
               ORDER BY created_at, id)
