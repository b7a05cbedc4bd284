-- base: drinks
SELECT invoice_id, inv_number, invoice_date, seq FROM sequences WHERE seq IS NOT NULL
