-- Loaded payments per customer and logical date, amounts summed exactly.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) <= 5),
     l AS (SELECT p.file_id, cur.logical_date, regexp_replace(p.line, '\r$', '') AS text
           FROM payment_lines p JOIN cur ON cur.file_id = p.file_id WHERE p.line_no > 1),
     c AS (SELECT *, length(b) - length(replace(b, ',', '')) + 1 AS n_fields
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l)),
     s AS (SELECT logical_date, string_split(array_to_string(list_transform(
                    regexp_extract_all(text, '"(?:[^"]|"")*"|[^,"]+|,'),
                    lambda t: CASE WHEN t = ',' THEN chr(31)
                              WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END), ''), chr(31)) AS f
           FROM c WHERE text <> '' AND n_fields = 8)
SELECT nullif(f[2], '') AS customer_id, logical_date, count(*) AS payments,
       CAST(sum(CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[6] AS DECIMAL(38, 12)) END) AS DOUBLE) AS amount_total
FROM s GROUP BY 1, 2
