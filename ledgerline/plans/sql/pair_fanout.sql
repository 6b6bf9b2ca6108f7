-- Ids whose repeats pair rows m by n, with divergent pairs among them.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807),
     lc AS (SELECT id, count(*) AS m FROM l GROUP BY id),
     rc AS (SELECT id, count(*) AS n FROM r GROUP BY id),
     pairs AS (
        SELECT l.id,
               (l.code_gender IS DISTINCT FROM r.code_gender OR l.flag_own_car IS DISTINCT FROM r.flag_own_car
                OR l.flag_own_realty IS DISTINCT FROM r.flag_own_realty
                OR l.amt_income_total IS DISTINCT FROM r.amt_income_total
                OR l.name_income_type IS DISTINCT FROM r.name_income_type
                OR l.days_birth IS DISTINCT FROM r.days_birth
                OR l.occupation_type IS DISTINCT FROM r.occupation_type) AS differs
        FROM l JOIN r ON l.id = r.id
        WHERE l.id IN (SELECT lc.id FROM lc JOIN rc ON lc.id = rc.id WHERE lc.m * rc.n > 1))
SELECT lc.id, lc.m AS local_rows, rc.n AS remote_rows, lc.m * rc.n AS pairs,
       (SELECT count(*) FROM pairs WHERE pairs.id = lc.id AND differs) AS divergent_pairs
FROM lc JOIN rc ON lc.id = rc.id
WHERE lc.m * rc.n > 1
