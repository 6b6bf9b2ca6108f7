-- Delivery health per partner.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1),
     counts AS (SELECT file_id, count(*) AS n FROM payment_lines GROUP BY file_id),
     span AS (SELECT min(logical_date) AS lo, max(logical_date) AS hi FROM payment_files),
     days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS logical_date FROM span),
     partners AS (SELECT DISTINCT partner_code FROM payment_files),
     missing AS (
        SELECT p.partner_code, count(*) AS missing_days
        FROM partners p, days d
        WHERE NOT EXISTS (SELECT 1 FROM payment_files f
                          WHERE f.partner_code = p.partner_code AND f.logical_date = d.logical_date)
        GROUP BY p.partner_code),
     per_path AS (
        SELECT partner_code, path, count(*) AS n,
               count(*) FILTER (WHERE arrived_at > CAST(logical_date + 1 AS TIMESTAMP) + INTERVAL 7200 SECOND) AS late
        FROM payment_files GROUP BY partner_code, path),
     deliveries AS (
        SELECT partner_code, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS files,
               count(*) FILTER (WHERE n >= 2) AS redelivered_paths, CAST(sum(late) AS BIGINT) AS late_deliveries
        FROM per_path GROUP BY partner_code),
     routed AS (
        SELECT cur.partner_code,
               count(*) FILTER (WHERE isodow(cur.logical_date) <= 5) AS load_files,
               count(*) FILTER (WHERE isodow(cur.logical_date) > 5) AS archive_files,
               CAST(coalesce(sum(greatest(coalesce(c.n, 0) - 1, 0)) FILTER (WHERE isodow(cur.logical_date) <= 5), 0) AS BIGINT) AS load_records,
               CAST(coalesce(sum(greatest(coalesce(c.n, 0) - 1, 0)) FILTER (WHERE isodow(cur.logical_date) > 5), 0) AS BIGINT) AS archive_records
        FROM cur LEFT JOIN counts c ON c.file_id = cur.file_id
        GROUP BY cur.partner_code)
SELECT d.partner_code, d.deliveries, d.files, d.redelivered_paths, d.late_deliveries,
       CAST(coalesce(m.missing_days, 0) AS BIGINT) AS missing_days,
       r.load_files, r.archive_files, r.load_records, r.archive_records
FROM deliveries d JOIN routed r ON r.partner_code = d.partner_code
LEFT JOIN missing m ON m.partner_code = d.partner_code
