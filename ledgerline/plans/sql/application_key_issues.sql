-- Repeated and null ids per copy, with the number of distinct whole rows.
WITH both_sides AS (
    SELECT 'local' AS side, * FROM application_local
    UNION ALL
    SELECT 'remote' AS side, * FROM application_remote
),
per_row AS (
    SELECT side, id, count(*) AS n
    FROM both_sides
    GROUP BY side, id, code_gender, flag_own_car, flag_own_realty, amt_income_total,
             name_income_type, days_birth, occupation_type
)
SELECT side, id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM per_row
GROUP BY side, id
HAVING sum(n) >= 2 OR id IS NULL
