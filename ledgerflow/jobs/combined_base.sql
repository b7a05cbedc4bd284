-- Payers of drinks and guest fees together, as DuckDB common table expressions.
owed AS (
  SELECT first_name, last_name, CAST(sum(d) AS DECIMAL(28,2)) AS drinks_amount, CAST(sum(g) AS DECIMAL(28,2)) AS guest_amount,
         CAST(sum(d) + sum(g) AS DECIMAL(28,2)) AS total_price, CAST(sum(n) AS INTEGER) AS item_count
  FROM (
    SELECT first_name, last_name, total_price AS d, 0 AS g, item_count AS n
    FROM (WITH {drinks} SELECT * FROM payer_totals)
    UNION ALL
    SELECT first_name, last_name, 0, amount, 1 FROM (WITH {court} SELECT * FROM c_unbilled)
  ) GROUP BY first_name, last_name
),
persons AS (WITH {drinks} SELECT * FROM person),
members AS (WITH {drinks} SELECT * FROM roster_clean),
mark AS (WITH {drinks} SELECT high_water FROM high_water),
matched AS (
  SELECT o.first_name, o.last_name, count(*) AS n, max(c.id) AS contact_id, max(c.label) AS label, max(c.method_of_payment) AS method
  FROM owed o LEFT JOIN members m ON m.first_name = o.first_name AND m.last_name = o.last_name
  LEFT JOIN persons c ON c.first_name = m.first_name AND c.family_name = m.last_name AND c.zip = m.postcode
  GROUP BY o.first_name, o.last_name
),
known AS (SELECT first_name, last_name, false AS new_guest, contact_id, method FROM matched WHERE n = 1 AND label IS NOT NULL),
new_guests AS (
  SELECT o.first_name, o.last_name, true AS new_guest, CAST(NULL AS BIGINT) AS contact_id, 2 AS method
  FROM owed o JOIN members m USING (first_name, last_name)
  GROUP BY o.first_name, o.last_name
  HAVING count(*) = 1 AND max(m.postcode) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM contacts c WHERE c.first_name = o.first_name AND c.family_name = o.last_name AND c.zip = max(m.postcode))
)
