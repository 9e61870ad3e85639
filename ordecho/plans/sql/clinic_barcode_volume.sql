-- Per refined duplicate of 2024-02-15 with a clinic: distinct barcodes (NULL counted once) among the
-- clinic's named requests in the lookback window.
-- Reads patch JSON with DuckDB, which keeps the first of repeated keys where the job keeps the
-- last; it states the result for tables whose patches repeat no key on the paths read.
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
    SELECT * FROM counted WHERE ct > 1 AND CAST(timezone('UTC', last_created_date) AS DATE) = DATE '2024-02-15'
), arrays AS (
    SELECT p.id AS patch_id, p.order_request_id,
           CAST(json_extract(p.data, '$.order_product.sub_products') AS JSON[]) AS items
    FROM patches p
    WHERE p.order_request_id IN (SELECT id FROM candidates) AND json_valid(p.data)
      AND json_type(p.data, '$.order_product.sub_products') = 'ARRAY'
), lines AS (
    SELECT patch_id, order_request_id, pos, json_extract_string(items[pos], '$.test_offering_name') AS name
    FROM arrays, generate_series(1, len(items)) s(pos)
), kept AS (
    SELECT *, max(patch_id) OVER (PARTITION BY order_request_id, name) AS best FROM lines
), tests AS (
    SELECT order_request_id,
           string_agg(name, ';' ORDER BY name NULLS LAST, patch_id, pos) AS test_offering_names
    FROM kept WHERE patch_id = best GROUP BY order_request_id
), keyed AS (
    SELECT c.id, c.product_id, c.created_at, c.patient_first_name, c.patient_last_name, c.patient_dob,
           CASE WHEN pr.slug = 'drug_response_panel' THEN pr.name || t.test_offering_names ELSE pr.name END
               AS product_partition_key
    FROM candidates c JOIN products pr ON pr.id = c.product_id
    LEFT JOIN tests t ON t.order_request_id = c.id
), grouped AS (
    SELECT *,
           max(created_at) OVER k2 AS last_created_at,
           count(*) OVER k2 AS sp_ct
    FROM keyed
    WINDOW k2 AS (PARTITION BY lower(patient_first_name), lower(patient_last_name), patient_dob,
                  product_partition_key)
), refined AS (
    SELECT g.*, r.clinic_id, r.uuid
    FROM grouped g JOIN requests r USING (id)
    WHERE g.sp_ct > 1 AND CAST(timezone('UTC', g.last_created_at) AS DATE) = DATE '2024-02-15'
)
SELECT f.id AS order_request_id,
       CAST(count(DISTINCT w.barcode) + max(CASE WHEN w.barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS barcode_count
FROM refined f JOIN recent w ON w.clinic_id = f.clinic_id
GROUP BY f.id
