-- Deliveries that arrived more than two hours after their logical day ended.
SELECT file_id, partner_code, logical_date, arrived_at,
       (epoch_us(arrived_at) - epoch_us(CAST(logical_date + 1 AS TIMESTAMP) + INTERVAL 7200 SECOND)) / 3.6e9 AS hours_late
FROM payment_files
WHERE arrived_at > CAST(logical_date + 1 AS TIMESTAMP) + INTERVAL 7200 SECOND
