-- Users with two or more distinct loaded tuples across accepted fetches.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM user_responses ORDER BY response_id),
     p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object FROM r),
     e AS (SELECT response_id, fetched_at, status_code, is_object, unnest(lst) AS elem,
                  CAST(unnest(range(len(lst))) AS INTEGER) AS position
           FROM (SELECT *, CAST(CASE WHEN is_object THEN json_extract(body, '$.users[*]') END AS JSON[]) AS lst FROM p
                 WHERE CASE WHEN is_object THEN json_type(body, '$.users') END = 'ARRAY')),
     x AS (SELECT *, json_keys(elem) AS k,
                  CASE WHEN json_type(elem, '$.company') = 'OBJECT' THEN json_keys(json_extract(elem, '$.company')) END AS ck
           FROM e),
     probs AS (
        SELECT response_id, position, unnest(list_concat(
                 [('missing_key:' || kk) FOR kk IN ['id','firstName','lastName','email','age','gender','phone','company'] IF NOT list_contains(k, kk)],
                 CASE WHEN ck IS NOT NULL THEN [('missing_key:company.' || kk) FOR kk IN ['name','title','department'] IF NOT list_contains(ck, kk)] ELSE [] END,
                 CASE WHEN list_contains(k, 'id') AND json_type(elem, '$.id') = 'NULL' THEN ['null_id'] ELSE [] END,
                 CASE WHEN list_contains(k, 'company') AND json_type(elem, '$.company') = 'NULL' THEN ['null_company'] ELSE [] END)) AS problem
        FROM x),
     reasons AS (
        SELECT p.response_id, p.fetched_at, p.endpoint, p.status_code,
               list_sort(list_distinct(list_concat(
                   CASE WHEN p.status_code <> 200 THEN ['bad_status'] ELSE [] END,
                   CASE WHEN NOT p.is_object THEN ['unparseable'] ELSE [] END,
                   coalesce((SELECT list(DISTINCT CASE WHEN starts_with(problem, 'missing_key') THEN 'missing_key' ELSE problem END)
                             FROM probs WHERE probs.response_id = p.response_id), []),
                   []))) AS reasons
        FROM p),
     accepted AS (SELECT response_id FROM reasons WHERE len(reasons) = 0),
     ae AS (SELECT x.response_id, x.fetched_at, x.position,
                   TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) AS id,
                   json_extract_string(elem, '$.firstName') AS first_name,
                   json_extract_string(elem, '$.lastName') AS last_name,
                   json_extract_string(elem, '$.email') AS email,
                   TRY_CAST(json_extract_string(elem, '$.age') AS BIGINT) AS age,
                   json_extract_string(elem, '$.gender') AS gender,
                   json_extract_string(elem, '$.phone') AS phone,
                   json_extract_string(elem, '$.company.name') AS company_name,
                   json_extract_string(elem, '$.company.title') AS company_title,
                   json_extract_string(elem, '$.company.department') AS company_department
            FROM x WHERE x.response_id IN (SELECT response_id FROM accepted)),
     users AS (
        SELECT id, coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') AS nome, email,
               age AS idade, gender AS genero, phone AS telefone
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn FROM ae)
        WHERE rn = 1),
     companies AS (
        SELECT row_number() OVER (ORDER BY fetched_at, response_id, position) AS id, id AS usuario_id,
               company_name AS nome_empresa, company_title AS cargo, company_department AS departamento
        FROM ae)
     , t AS (SELECT id, coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None') AS nome, email, age, gender, phone, fetched_at FROM ae)
SELECT id, count(*) AS occurrences,
       count(DISTINCT (nome, email, age, gender, phone)) AS versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM t GROUP BY id HAVING count(DISTINCT (nome, email, age, gender, phone)) >= 2
