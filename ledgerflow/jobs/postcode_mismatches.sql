-- base: drinks
, roster_one AS (
  SELECT first_name, last_name, CASE WHEN count(*) = 1 THEN max(postcode) END AS roster_postcode
  FROM roster_clean GROUP BY first_name, last_name
)
SELECT o.first_name, o.last_name, r.roster_postcode, c.id AS contact_id, c.zip
FROM outcomes o
JOIN person c ON c.first_name = o.first_name AND c.family_name = o.last_name
LEFT JOIN roster_one r ON r.first_name = o.first_name AND r.last_name = o.last_name
WHERE o.outcome = 'no_contact'
