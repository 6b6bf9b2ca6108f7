-- Per id bucket: row counts of each copy and whether the row multisets differ (exact).
WITH l AS (SELECT * FROM application_local WHERE id IS NOT NULL),
     r AS (SELECT * FROM application_remote WHERE id IS NOT NULL),
     only_l AS (SELECT * FROM l EXCEPT ALL SELECT * FROM r),
     only_r AS (SELECT * FROM r EXCEPT ALL SELECT * FROM l),
     diff AS (SELECT DISTINCT CAST(floor(id / 10000) AS BIGINT) AS bucket FROM only_l
              UNION SELECT DISTINCT CAST(floor(id / 10000) AS BIGINT) FROM only_r),
     lb AS (SELECT CAST(floor(id / 10000) AS BIGINT) AS bucket, count(*) AS n FROM l GROUP BY 1),
     rb AS (SELECT CAST(floor(id / 10000) AS BIGINT) AS bucket, count(*) AS n FROM r GROUP BY 1)
SELECT coalesce(lb.bucket, rb.bucket) AS bucket, coalesce(lb.n, 0) AS local_rows,
       coalesce(rb.n, 0) AS remote_rows,
       coalesce(lb.bucket, rb.bucket) IN (SELECT bucket FROM diff) AS differs
FROM lb FULL OUTER JOIN rb ON lb.bucket = rb.bucket
