-- Per logical date: current deliveries, partners and record lines by route.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1),
     counts AS (SELECT file_id, count(*) AS n FROM payment_lines GROUP BY file_id)
SELECT cur.logical_date, dayname(cur.logical_date) AS weekday_name,
       CASE WHEN isodow(cur.logical_date) <= 5 THEN 'load' ELSE 'archive' END AS route,
       count(*) AS files, count(DISTINCT cur.partner_code) AS partners,
       CAST(sum(greatest(coalesce(c.n, 0) - 1, 0)) AS BIGINT) AS record_count
FROM cur LEFT JOIN counts c ON c.file_id = cur.file_id
GROUP BY cur.logical_date
