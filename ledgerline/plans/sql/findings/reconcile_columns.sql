-- Column-list findings over the default range, without the run stamps.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807)
SELECT 'AUSENTE_GCP' AS tipo_inconsistencia, l.id AS id_registro,
       'Registro ID ' || CAST(l.id AS VARCHAR) || ' existe no local mas não foi encontrado no GCP' AS descricao,
       l.code_gender || '|' || CASE WHEN isnan(l.amt_income_total) THEN 'NaN' ELSE CAST(l.amt_income_total AS VARCHAR) END
           || '|' || l.name_income_type AS dados_local,
       CAST(NULL AS VARCHAR) AS dados_gcp
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = l.id)
UNION ALL
SELECT 'AUSENTE_LOCAL', r.id, 'Registro ID ' || CAST(r.id AS VARCHAR) || ' existe no GCP mas não foi encontrado no local',
       NULL,
       r.code_gender || '|' || CASE WHEN isnan(r.amt_income_total) THEN 'NaN' ELSE CAST(r.amt_income_total AS VARCHAR) END
           || '|' || r.name_income_type
FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = r.id)
UNION ALL
SELECT 'DIVERGENCIA_VALORES', l.id, 'Registro ID ' || CAST(l.id AS VARCHAR) || ' possui valores divergentes entre local e GCP',
       l.code_gender || '|' || CASE WHEN isnan(l.amt_income_total) THEN 'NaN' ELSE CAST(l.amt_income_total AS VARCHAR) END
           || '|' || CAST(l.days_birth AS VARCHAR) || '|' || coalesce(l.occupation_type, 'NULL'),
       r.code_gender || '|' || CASE WHEN isnan(r.amt_income_total) THEN 'NaN' ELSE CAST(r.amt_income_total AS VARCHAR) END
           || '|' || CAST(r.days_birth AS VARCHAR) || '|' || coalesce(r.occupation_type, 'NULL')
FROM l JOIN r ON l.id = r.id
WHERE coalesce(l.code_gender != r.code_gender, false)
   OR coalesce(l.amt_income_total != r.amt_income_total, false)
   OR coalesce(l.days_birth != r.days_birth, false)
   OR coalesce(l.occupation_type, '') != coalesce(r.occupation_type, '')
   OR coalesce(l.flag_own_car != r.flag_own_car, false)
   OR coalesce(l.flag_own_realty != r.flag_own_realty, false)
