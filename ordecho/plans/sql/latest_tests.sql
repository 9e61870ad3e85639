-- Per first-pass duplicate of 2024-02-15 with an array of tests in some patch: every test ever
-- listed, with the lines of its highest patch id, names and statuses joined with ';' in name
-- (NULL last), patch id and array position order.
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
    SELECT patch_id, order_request_id, pos, json_extract_string(items[pos], '$.test_offering_name') AS name,
           json_extract_string(items[pos], '$.test_status') AS status
    FROM arrays, generate_series(1, len(items)) s(pos)
), kept AS (
    SELECT *, max(patch_id) OVER (PARTITION BY order_request_id, name) AS best FROM lines
), joined AS (
    SELECT order_request_id,
           string_agg(name, ';' ORDER BY name NULLS LAST, patch_id, pos) AS test_offering_names,
           string_agg(status, ';' ORDER BY name NULLS LAST, patch_id, pos) AS test_statuses
    FROM kept WHERE patch_id = best GROUP BY order_request_id
)
SELECT a.order_request_id, j.test_offering_names, j.test_statuses
FROM (SELECT DISTINCT order_request_id FROM arrays) a LEFT JOIN joined j USING (order_request_id)
