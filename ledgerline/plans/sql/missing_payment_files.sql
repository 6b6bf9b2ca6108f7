-- Partner days of the whole date span with no delivery.
WITH span AS (SELECT min(logical_date) AS lo, max(logical_date) AS hi FROM payment_files),
     days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS logical_date FROM span),
     partners AS (SELECT DISTINCT partner_code FROM payment_files)
SELECT p.partner_code, d.logical_date, dayname(d.logical_date) AS weekday_name
FROM partners p, days d
WHERE NOT EXISTS (SELECT 1 FROM payment_files f
                  WHERE f.partner_code = p.partner_code AND f.logical_date = d.logical_date)
