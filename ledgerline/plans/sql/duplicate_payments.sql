-- Payment ids on two or more 8-field record lines of any delivery.
WITH l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text FROM payment_lines WHERE line_no > 1),
     c AS (SELECT *, length(b) - length(replace(b, ',', '')) + 1 AS n_fields
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l)),
     s AS (SELECT file_id, string_split(array_to_string(list_transform(
                    regexp_extract_all(text, '"(?:[^"]|"")*"|[^,"]+|,'),
                    lambda t: CASE WHEN t = ',' THEN chr(31)
                              WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END), ''), chr(31)) AS f
           FROM c WHERE n_fields = 8)
SELECT nullif(f[1], '') AS payment_id, count(*) AS occurrences, count(DISTINCT file_id) AS files,
       count(DISTINCT nullif(f[6], '')) AS amounts
FROM s GROUP BY 1 HAVING count(*) >= 2
