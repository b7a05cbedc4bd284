-- base: drinks
SELECT (SELECT count(*) FROM invoices) AS invoices,
       (SELECT CAST(coalesce(sum(item_count), 0) AS BIGINT) FROM invoices) AS items,
       (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) FROM invoices) AS invoiced_amount,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) FROM unbilled) AS open_amount,
       (SELECT count(*) FROM rejects WHERE stage = 'payer') AS rejected_payers,
       (SELECT count(*) FROM rejects WHERE stage = 'booking') AS rejected_lines,
       (SELECT arg_min(inv_number, seq) FROM invoices) AS first_number,
       (SELECT arg_max(inv_number, seq) FROM invoices) AS last_number
