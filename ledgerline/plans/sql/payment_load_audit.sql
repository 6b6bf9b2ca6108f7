-- Per current weekday file: counted records against loaded, blank and malformed lines.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) <= 5),
     l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text FROM payment_lines
           WHERE file_id IN (SELECT file_id FROM cur)),
     c AS (SELECT file_id, line_no, text,
                  length(b) - length(replace(b, ',', '')) + 1 AS n_fields
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l)),
     per_file AS (
        SELECT file_id, count(*) AS n_lines,
               count(*) FILTER (WHERE line_no > 1 AND text <> '' AND n_fields = 8) AS loaded,
               count(*) FILTER (WHERE line_no > 1 AND text = '') AS blank,
               count(*) FILTER (WHERE line_no > 1 AND text <> '' AND n_fields <> 8) AS malformed
        FROM c GROUP BY file_id)
SELECT cur.file_id, cur.partner_code, cur.logical_date,
       CAST(greatest(coalesce(p.n_lines, 0) - 1, 0) AS BIGINT) AS record_count,
       coalesce(p.loaded, 0) AS loaded, coalesce(p.blank, 0) AS blank, coalesce(p.malformed, 0) AS malformed
FROM cur LEFT JOIN per_file p ON p.file_id = cur.file_id
