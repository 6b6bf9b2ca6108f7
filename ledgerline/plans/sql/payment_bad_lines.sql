-- Record lines of current weekday files whose field count is not 8.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) <= 5),
     l AS (SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS text FROM payment_lines
           WHERE line_no > 1 AND file_id IN (SELECT file_id FROM cur)),
     c AS (SELECT *, CAST(length(b) - length(replace(b, ',', '')) + 1 AS INTEGER) AS field_count
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l))
SELECT file_id, line_no, line, field_count FROM c WHERE text <> '' AND field_count <> 8
