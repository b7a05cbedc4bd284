-- base: drinks
SELECT inv_number, first_name, last_name, contact_id, invoice_date, total_price, item_count, payment_information
FROM invoices
