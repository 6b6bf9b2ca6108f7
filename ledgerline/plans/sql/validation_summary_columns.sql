-- Column-list findings per type over the default range.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807),
     f AS (
        SELECT 'AUSENTE_GCP' AS tipo_inconsistencia FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = l.id)
        UNION ALL
        SELECT 'AUSENTE_LOCAL' FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = r.id)
        UNION ALL
        SELECT 'DIVERGENCIA_VALORES' FROM l JOIN r ON l.id = r.id
        WHERE coalesce(l.code_gender != r.code_gender, false)
           OR coalesce(l.amt_income_total != r.amt_income_total, false)
           OR coalesce(l.days_birth != r.days_birth, false)
           OR coalesce(l.occupation_type, '') != coalesce(r.occupation_type, '')
           OR coalesce(l.flag_own_car != r.flag_own_car, false)
           OR coalesce(l.flag_own_realty != r.flag_own_realty, false))
SELECT tipo_inconsistencia, count(*) AS total
FROM f GROUP BY tipo_inconsistencia
ORDER BY total DESC, tipo_inconsistencia
