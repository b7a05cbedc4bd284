-- base: drinks
, r AS (
  SELECT first_name, last_name, count(*) AS n, any_value(struct_pack(email, street, city, postcode, iban)) AS v
  FROM (SELECT DISTINCT * FROM roster_clean) GROUP BY first_name, last_name
),
c AS (
  SELECT first_name, family_name AS last_name, count(*) AS n,
         any_value(struct_pack(email := primary_email, street, city, postcode := zip, iban)) AS v
  FROM person GROUP BY first_name, family_name
),
both_sides AS (
  SELECT coalesce(r.first_name, c.first_name) AS first_name, coalesce(r.last_name, c.last_name) AS last_name,
         coalesce(r.n, 0) AS roster_rows, coalesce(c.n, 0) AS contact_rows,
         list_filter([
           CASE WHEN coalesce(r.v.email, '') <> coalesce(c.v.email, '') THEN 'email' END,
           CASE WHEN coalesce(r.v.street, '') <> coalesce(c.v.street, '') THEN 'street' END,
           CASE WHEN coalesce(r.v.city, '') <> coalesce(c.v.city, '') THEN 'city' END,
           CASE WHEN coalesce(r.v.postcode, '') <> coalesce(c.v.postcode, '') THEN 'zip' END,
           CASE WHEN coalesce(r.v.iban, '') <> coalesce(c.v.iban, '') THEN 'iban' END], lambda x: x IS NOT NULL) AS found
  FROM r FULL JOIN c ON r.first_name IS NOT DISTINCT FROM c.first_name AND r.last_name IS NOT DISTINCT FROM c.last_name
),
told AS (
  SELECT *, CASE WHEN roster_rows = 0 THEN 'contact_only' WHEN contact_rows = 0 THEN 'roster_only'
                 WHEN roster_rows > 1 OR contact_rows > 1 THEN 'ambiguous'
                 WHEN len(found) > 0 THEN 'different' ELSE 'same' END AS status
  FROM both_sides
)
SELECT first_name, last_name, roster_rows, contact_rows, status,
       CASE WHEN status = 'different' THEN found ELSE CAST([] AS VARCHAR[]) END AS differences
FROM told
