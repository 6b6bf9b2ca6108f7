-- Paths delivered more than once, with the winning delivery.
SELECT path, any_value(partner_code) AS partner_code, any_value(logical_date) AS logical_date,
       count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(file_id, (arrived_at, file_id)) AS current_file_id
FROM payment_files
GROUP BY path
HAVING count(*) >= 2
