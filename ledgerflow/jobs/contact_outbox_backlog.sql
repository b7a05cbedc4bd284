SELECT c.run_id, r.run_date, c.first_name, c.family_name, c.zip, c.primary_email, c.salutation, c.street, c.city,
       c.mobile_phone, c.private_phone, c.iban, c.bic, c.sepa_mandate, c.method_of_payment, c.groups
FROM run_contacts c JOIN billing_runs r USING (run_id)
WHERE r.committed_at IS NOT NULL AND r.kind = 'onboarding'
  AND NOT EXISTS (SELECT 1 FROM contacts k WHERE k.first_name = c.first_name AND k.family_name = c.family_name AND k.zip = c.zip)
