-- base: drinks
, rc AS (SELECT first_name, last_name, count(*) AS roster_rows FROM roster GROUP BY first_name, last_name)
SELECT m.first_name, m.last_name, count(*) AS match_rows, coalesce(max(rc.roster_rows), 0) AS roster_rows,
       coalesce(list(DISTINCT m.contact_id ORDER BY m.contact_id) FILTER (WHERE m.contact_id IS NOT NULL), []) AS contact_ids
FROM matches m LEFT JOIN rc USING (first_name, last_name)
GROUP BY m.first_name, m.last_name HAVING count(*) > 1
