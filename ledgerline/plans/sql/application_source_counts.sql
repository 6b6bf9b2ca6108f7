-- Rows of each application copy as read.
SELECT 'local' AS side, count(*) AS rows FROM application_local
UNION ALL
SELECT 'remote' AS side, count(*) AS rows FROM application_remote
