-- Manifest of every delivery: day name, route, record count and archive name.
WITH counts AS (SELECT file_id, count(*) AS n FROM payment_lines GROUP BY file_id)
SELECT f.file_id, f.partner_code, f.logical_date, f.path,
       dayname(f.logical_date) AS weekday_name,
       CASE WHEN isodow(f.logical_date) <= 5 THEN 'load' ELSE 'archive' END AS route,
       CAST(greatest(coalesce(c.n, 0) - 1, 0) AS BIGINT) AS record_count,
       CASE WHEN isodow(f.logical_date) > 5
            THEN regexp_replace(regexp_extract(f.path, '[^/]*$'), '\.csv$', '') || '_'
                 || strftime(f.logical_date, '%Y%m%d') || '.csv' END AS archive_name
FROM payment_files f LEFT JOIN counts c ON c.file_id = f.file_id
