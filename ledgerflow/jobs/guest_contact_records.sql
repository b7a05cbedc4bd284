-- base: drinks
SELECT r.first_name, r.last_name AS family_name, r.email AS primary_email, r.email AS private_email,
       r.salutation, coalesce(r.street, '') AS street, coalesce(r.city, '') AS city,
       coalesce(r.postcode, '') AS zip, coalesce(r.mobile, '') AS mobile_phone,
       coalesce(r.phone, '') AS private_phone, coalesce(r.iban, '') AS iban, coalesce(r.bic, '') AS bic,
       coalesce(r.mandate, '') AS sepa_mandate, 2 AS method_of_payment, 1 AS preferred_email_field,
       0 AS preferred_communication_way, false AS is_company, [grp.guest_url] AS groups
FROM roster_clean r CROSS JOIN grp
