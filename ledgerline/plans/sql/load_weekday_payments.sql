-- Parsed records of current weekday deliveries (lines with exactly 8 fields).
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) <= 5),
     l AS (SELECT p.file_id, cur.partner_code, cur.logical_date, p.line_no,
                  regexp_replace(p.line, '\r$', '') AS text
           FROM payment_lines p JOIN cur ON cur.file_id = p.file_id WHERE p.line_no > 1),
     c AS (SELECT *, length(b) - length(replace(b, ',', '')) + 1 AS n_fields
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l)),
     s AS (SELECT *, string_split(array_to_string(list_transform(
                    regexp_extract_all(text, '"(?:[^"]|"")*"|[^,"]+|,'),
                    lambda t: CASE WHEN t = ',' THEN chr(31)
                              WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END), ''), chr(31)) AS f
           FROM c WHERE text <> '' AND n_fields = 8)
SELECT file_id, partner_code, logical_date, line_no,
       nullif(f[1], '') AS payment_id, nullif(f[2], '') AS customer_id, nullif(f[3], '') AS installment,
       nullif(f[4], '') AS due_date, nullif(f[5], '') AS paid_at, nullif(f[6], '') AS amount,
       nullif(f[7], '') AS channel, nullif(f[8], '') AS note
FROM s
