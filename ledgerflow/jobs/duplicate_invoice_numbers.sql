SELECT inv_number, count(*) AS copies, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       list(invoice_id ORDER BY invoice_id) AS invoice_ids
FROM issued_invoices WHERE inv_number IS NOT NULL
GROUP BY inv_number HAVING count(*) > 1
