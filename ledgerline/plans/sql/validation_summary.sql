-- Whole-row findings per type over the default range.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807),
     f AS (
        SELECT 'AUSENTE_GCP' AS tipo_inconsistencia FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = l.id)
        UNION ALL
        SELECT 'AUSENTE_LOCAL' FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = r.id)
        UNION ALL
        SELECT 'DIVERGENCIA_VALORES' FROM l JOIN r ON l.id = r.id
        WHERE l.code_gender IS DISTINCT FROM r.code_gender OR l.flag_own_car IS DISTINCT FROM r.flag_own_car
           OR l.flag_own_realty IS DISTINCT FROM r.flag_own_realty
           OR l.amt_income_total IS DISTINCT FROM r.amt_income_total
           OR l.name_income_type IS DISTINCT FROM r.name_income_type
           OR l.days_birth IS DISTINCT FROM r.days_birth
           OR l.occupation_type IS DISTINCT FROM r.occupation_type)
SELECT tipo_inconsistencia, count(*) AS total_inconsistencias
FROM f GROUP BY tipo_inconsistencia
ORDER BY total_inconsistencias DESC, tipo_inconsistencia
