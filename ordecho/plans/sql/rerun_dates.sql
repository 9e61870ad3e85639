-- Report dates whose lookback holds a named request with id above the watermark (the largest id
-- among requests created before 2024-02-01).
WITH wm AS (
    SELECT coalesce(max(id), -1) AS w FROM requests WHERE created_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
), fresh AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
           timezone('UTC', created_at) = CAST(CAST(timezone('UTC', created_at) AS DATE) AS TIMESTAMP) AS midnight
    FROM requests, wm
    WHERE id > wm.w AND coalesce(patient_first_name, '') <> '' AND coalesce(patient_last_name, '') <> ''
)
SELECT CAST(f.day + INTERVAL (k) DAY AS DATE) AS report_date, CAST(count(*) AS BIGINT) AS new_requests
FROM fresh f, range(0, 31) r(k)
WHERE k <= CASE WHEN f.midnight THEN 29 ELSE 30 END
GROUP BY 1
