-- base: drinks
SELECT first_name, family_name, zip, count(*) AS copies, list(id ORDER BY id) AS ids,
       list(label ORDER BY id) AS labels
FROM person WHERE zip IS NOT NULL
GROUP BY first_name, family_name, zip HAVING count(*) > 1
