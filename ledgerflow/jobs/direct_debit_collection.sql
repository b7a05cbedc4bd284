-- base: drinks
SELECT i.inv_number, i.first_name, i.last_name, i.contact_id, i.total_price, c.iban, r.bic, r.mandate,
       CASE WHEN i.total_price <= 0 THEN 'nothing_due' WHEN coalesce(trim(c.iban), '') = '' THEN 'no_iban'
            WHEN coalesce(trim(r.mandate), '') = '' THEN 'no_mandate' ELSE 'ready' END AS status
FROM invoices i JOIN contacts c ON c.id = i.contact_id JOIN roster_clean r ON r.first_name = i.first_name AND r.last_name = i.last_name
WHERE i.payment_information = 'debit'
