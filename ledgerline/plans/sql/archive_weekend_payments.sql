-- Every line of current weekend deliveries under its dated archive name.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
                   FROM payment_files) WHERE rn = 1 AND isodow(logical_date) > 5)
SELECT cur.partner_code,
       regexp_replace(regexp_extract(cur.path, '[^/]*$'), '\.csv$', '') || '_'
           || strftime(cur.logical_date, '%Y%m%d') || '.csv' AS archive_name,
       cur.logical_date, p.file_id, p.line_no, p.line
FROM payment_lines p JOIN cur ON cur.file_id = p.file_id
