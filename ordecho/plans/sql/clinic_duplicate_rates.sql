-- Per clinic: named requests created in February 2024 and how many of them are refined duplicates on
-- some report date of February 2024.
-- Reads patch JSON with DuckDB, which keeps the first of repeated keys where the job keeps the
-- last; it states the result for tables whose patches repeat no key on the paths read.
WITH dates AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)
), named AS (
    SELECT * FROM requests
    WHERE coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
), recent AS (
    SELECT d.report_date, n.*,
           max(n.created_at) OVER grp AS last_created_date,
           coalesce((epoch_us(n.created_at) - epoch_us(lag(n.created_at) OVER seq) + 43200000000)
                    // 86400000000, 0) AS diff_date
    FROM dates d JOIN named n
      ON timezone('UTC', n.created_at) > CAST(d.report_date - INTERVAL 30 DAY AS TIMESTAMP)
     AND timezone('UTC', n.created_at) < CAST(d.report_date + INTERVAL 1 DAY AS TIMESTAMP)
    WINDOW grp AS (PARTITION BY d.report_date, lower(n.patient_first_name), lower(n.patient_last_name),
                   n.patient_dob, n.product_id),
           seq AS (PARTITION BY d.report_date, lower(n.patient_first_name), lower(n.patient_last_name),
                   n.patient_dob, n.product_id ORDER BY n.created_at, n.id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY report_date, lower(patient_first_name), lower(patient_last_name),
                                          patient_dob, product_id) AS ct
    FROM recent WHERE diff_date <= 30
), candidates AS (
    SELECT * FROM counted WHERE ct > 1 AND CAST(timezone('UTC', last_created_date) AS DATE) = report_date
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
    SELECT c.report_date, c.id, c.product_id, c.created_at, c.patient_first_name, c.patient_last_name, c.patient_dob,
           CASE WHEN pr.slug = 'drug_response_panel' THEN pr.name || t.test_offering_names ELSE pr.name END
               AS part
    FROM candidates c JOIN products pr ON pr.id = c.product_id
    LEFT JOIN tests t ON t.order_request_id = c.id
), grouped AS (
    SELECT *, max(created_at) OVER k2 AS last_created_at, count(*) OVER k2 AS sp_ct
    FROM keyed
    WINDOW k2 AS (PARTITION BY report_date, lower(patient_first_name), lower(patient_last_name), patient_dob, part)
), refined AS (
    SELECT * FROM grouped WHERE sp_ct > 1 AND CAST(timezone('UTC', last_created_at) AS DATE) = report_date
)
, period AS (
    SELECT id, clinic_id FROM requests
    WHERE created_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
      AND coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
      AND clinic_id IS NOT NULL
)
SELECT clinic_id, CAST(count(*) AS BIGINT) AS named_requests,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM refined)) AS BIGINT) AS reported_requests,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM refined)) AS DOUBLE) / count(*) AS duplicate_rate
FROM period
GROUP BY clinic_id
