-- Per report date of February 2024 and clinic: distinct barcodes (NULL counts once) and named
-- requests among the clinic's named requests in that date's 30-day lookback window.
WITH dates AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)
), named AS (
    SELECT clinic_id, barcode, created_at FROM requests
    WHERE clinic_id IS NOT NULL
      AND coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
)
SELECT d.report_date, n.clinic_id,
       CAST(count(DISTINCT n.barcode) + max(CASE WHEN n.barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS barcode_volume,
       CAST(count(*) AS BIGINT) AS named_requests
FROM dates d JOIN named n
  ON timezone('UTC', n.created_at) > CAST(d.report_date - INTERVAL 30 DAY AS TIMESTAMP)
 AND timezone('UTC', n.created_at) < CAST(d.report_date + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2
