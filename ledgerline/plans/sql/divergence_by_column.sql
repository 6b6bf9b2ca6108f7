-- Per column, id-matched row pairs that differ (null-safe) and null mismatches.
WITH l AS (SELECT * FROM application_local WHERE id BETWEEN 5008804 AND 9223372036854775807),
     r AS (SELECT * FROM application_remote WHERE id BETWEEN 5008804 AND 9223372036854775807),
     p AS (SELECT l.code_gender AS l1, r.code_gender AS r1, l.flag_own_car AS l2, r.flag_own_car AS r2,
                  l.flag_own_realty AS l3, r.flag_own_realty AS r3, l.amt_income_total AS l4,
                  r.amt_income_total AS r4, l.name_income_type AS l5, r.name_income_type AS r5,
                  l.days_birth AS l6, r.days_birth AS r6, l.occupation_type AS l7, r.occupation_type AS r7
           FROM l JOIN r ON l.id = r.id)
SELECT 'code_gender' AS column_name, count(*) FILTER (WHERE l1 IS DISTINCT FROM r1) AS differing_pairs, count(*) FILTER (WHERE (l1 IS NULL) <> (r1 IS NULL)) AS null_mismatches FROM p
UNION ALL SELECT 'flag_own_car', count(*) FILTER (WHERE l2 IS DISTINCT FROM r2), count(*) FILTER (WHERE (l2 IS NULL) <> (r2 IS NULL)) FROM p
UNION ALL SELECT 'flag_own_realty', count(*) FILTER (WHERE l3 IS DISTINCT FROM r3), count(*) FILTER (WHERE (l3 IS NULL) <> (r3 IS NULL)) FROM p
UNION ALL SELECT 'amt_income_total', count(*) FILTER (WHERE l4 IS DISTINCT FROM r4), count(*) FILTER (WHERE (l4 IS NULL) <> (r4 IS NULL)) FROM p
UNION ALL SELECT 'name_income_type', count(*) FILTER (WHERE l5 IS DISTINCT FROM r5), count(*) FILTER (WHERE (l5 IS NULL) <> (r5 IS NULL)) FROM p
UNION ALL SELECT 'days_birth', count(*) FILTER (WHERE l6 IS DISTINCT FROM r6), count(*) FILTER (WHERE (l6 IS NULL) <> (r6 IS NULL)) FROM p
UNION ALL SELECT 'occupation_type', count(*) FILTER (WHERE l7 IS DISTINCT FROM r7), count(*) FILTER (WHERE (l7 IS NULL) <> (r7 IS NULL)) FROM p
