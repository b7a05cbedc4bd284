-- base: drinks
, matched AS (
  SELECT DISTINCT r.first_name, r.last_name FROM roster_clean r JOIN contacts c
    ON r.first_name = c.first_name AND r.last_name = c.family_name AND r.postcode = c.zip
), rc AS (
  SELECT first_name, last_name, count(*) AS roster_rows,
         CASE WHEN count(*) = 1 THEN max(postcode) END AS postcode
  FROM roster_clean GROUP BY first_name, last_name
), eligible AS (
  SELECT p.first_name, p.last_name
  FROM payers p JOIN rc USING (first_name, last_name)
  WHERE rc.roster_rows = 1 AND rc.postcode IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.first_name = p.first_name AND m.last_name = p.last_name)
)
SELECT r.first_name, r.last_name AS family_name, r.email AS primary_email, r.email AS private_email,
       r.salutation, coalesce(r.street, '') AS street, coalesce(r.city, '') AS city,
       coalesce(r.postcode, '') AS zip, coalesce(r.mobile, '') AS mobile_phone,
       coalesce(r.phone, '') AS private_phone, coalesce(r.iban, '') AS iban, coalesce(r.bic, '') AS bic,
       coalesce(r.mandate, '') AS sepa_mandate, 2 AS method_of_payment, 1 AS preferred_email_field,
       0 AS preferred_communication_way, false AS is_company, [grp.guest_url] AS groups
FROM roster_clean r JOIN eligible e USING (first_name, last_name) CROSS JOIN grp
