-- Nulls and blank texts per column of each copy.
WITH both_sides AS (
    SELECT 'local' AS side, * FROM application_local
    UNION ALL
    SELECT 'remote' AS side, * FROM application_remote
)
SELECT side, column_name, rows, nulls, blanks FROM (
    SELECT side, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'code_gender', count(*), count(*) FILTER (WHERE code_gender IS NULL), count(*) FILTER (WHERE regexp_full_match(code_gender, '\s*')) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'flag_own_car', count(*), count(*) FILTER (WHERE flag_own_car IS NULL), count(*) FILTER (WHERE regexp_full_match(flag_own_car, '\s*')) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'flag_own_realty', count(*), count(*) FILTER (WHERE flag_own_realty IS NULL), count(*) FILTER (WHERE regexp_full_match(flag_own_realty, '\s*')) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'amt_income_total', count(*), count(*) FILTER (WHERE amt_income_total IS NULL), CAST(0 AS BIGINT) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'name_income_type', count(*), count(*) FILTER (WHERE name_income_type IS NULL), count(*) FILTER (WHERE regexp_full_match(name_income_type, '\s*')) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'days_birth', count(*), count(*) FILTER (WHERE days_birth IS NULL), CAST(0 AS BIGINT) FROM both_sides GROUP BY side
    UNION ALL SELECT side, 'occupation_type', count(*), count(*) FILTER (WHERE occupation_type IS NULL), count(*) FILTER (WHERE regexp_full_match(occupation_type, '\s*')) FROM both_sides GROUP BY side
)
