-- base: drinks
, matched AS (
  SELECT DISTINCT r.first_name, r.last_name FROM roster_clean r JOIN contacts c
    ON r.first_name = c.first_name AND r.last_name = c.family_name AND r.postcode = c.zip
), rc AS (
  SELECT first_name, last_name, count(*) AS roster_rows,
         CASE WHEN count(*) = 1 THEN max(postcode) END AS postcode
  FROM roster_clean GROUP BY first_name, last_name
)
SELECT p.first_name, p.last_name, coalesce(rc.roster_rows, 0) AS roster_rows, rc.postcode
FROM payers p LEFT JOIN rc USING (first_name, last_name)
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.first_name = p.first_name AND m.last_name = p.last_name)
