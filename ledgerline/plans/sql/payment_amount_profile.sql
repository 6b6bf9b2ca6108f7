-- How loaded amounts are written, per logical date and partner.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) <= 5),
     l AS (SELECT p.file_id, cur.partner_code, cur.logical_date, regexp_replace(p.line, '\r$', '') AS text
           FROM payment_lines p JOIN cur ON cur.file_id = p.file_id WHERE p.line_no > 1),
     c AS (SELECT *, length(b) - length(replace(b, ',', '')) + 1 AS n_fields
           FROM (SELECT *, regexp_replace(text, '(^|,)"(?:[^"]|"")*("|$)', '\1', 'g') AS b FROM l)),
     s AS (SELECT partner_code, logical_date, nullif(string_split(array_to_string(list_transform(
                    regexp_extract_all(text, '"(?:[^"]|"")*"|[^,"]+|,'),
                    lambda t: CASE WHEN t = ',' THEN chr(31)
                              WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END), ''), chr(31))[6], '') AS amount
           FROM c WHERE text <> '' AND n_fields = 8)
SELECT logical_date, partner_code, count(*) AS payments,
       count(*) FILTER (WHERE regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')) AS plain_amounts,
       count(*) FILTER (WHERE regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND starts_with(amount, '-')) AS negative_amounts,
       count(*) FILTER (WHERE regexp_full_match(amount, '-?[0-9]+,[0-9]+')) AS comma_amounts,
       count(*) FILTER (WHERE amount IS NULL) AS empty_amounts,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
                        AND NOT regexp_full_match(amount, '-?[0-9]+,[0-9]+')) AS other_amounts
FROM s GROUP BY logical_date, partner_code
