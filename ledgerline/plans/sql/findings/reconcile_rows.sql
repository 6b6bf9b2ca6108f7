-- Whole-row findings over the default range, without the run stamps; rows as JSON objects.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807)
SELECT 'AUSENTE_GCP' AS tipo_inconsistencia, l.id AS id_registro,
       'Registro ID ' || CAST(l.id AS VARCHAR) || ' existe no local mas não foi encontrado no GCP' AS descricao,
       CAST(to_json(l) AS VARCHAR) AS dados_local, CAST(NULL AS VARCHAR) AS dados_gcp
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = l.id)
UNION ALL
SELECT 'AUSENTE_LOCAL', r.id, 'Registro ID ' || CAST(r.id AS VARCHAR) || ' existe no GCP mas não foi encontrado no local',
       NULL, CAST(to_json(r) AS VARCHAR)
FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = r.id)
UNION ALL
SELECT 'DIVERGENCIA_VALORES', l.id, 'Registro ID ' || CAST(l.id AS VARCHAR) || ' possui valores divergentes entre local e GCP',
       CAST(to_json(l) AS VARCHAR), CAST(to_json(r) AS VARCHAR)
FROM l JOIN r ON l.id = r.id
WHERE l.code_gender IS DISTINCT FROM r.code_gender OR l.flag_own_car IS DISTINCT FROM r.flag_own_car
   OR l.flag_own_realty IS DISTINCT FROM r.flag_own_realty OR l.amt_income_total IS DISTINCT FROM r.amt_income_total
   OR l.name_income_type IS DISTINCT FROM r.name_income_type OR l.days_birth IS DISTINCT FROM r.days_birth
   OR l.occupation_type IS DISTINCT FROM r.occupation_type
