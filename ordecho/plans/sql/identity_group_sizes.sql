-- Size, time span and distinct clinics of every identity group of named requests.
SELECT lower(patient_first_name) AS first_name_key, lower(patient_last_name) AS last_name_key, patient_dob,
       product_id, CAST(count(*) AS BIGINT) AS requests, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, CAST(count(DISTINCT clinic_id) AS BIGINT) AS clinics
FROM requests
WHERE coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
GROUP BY 1, 2, 3, 4
