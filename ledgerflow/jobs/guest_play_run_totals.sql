-- base: court
SELECT (SELECT count(*) FROM g_invoices) AS invoices,
       (SELECT CAST(coalesce(sum(item_count), 0) AS BIGINT) FROM g_invoices) AS items,
       (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) FROM g_invoices) AS invoiced_amount,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) FROM c_unbilled) AS open_amount,
       (SELECT count(*) FROM outcomes WHERE outcome <> 'invoiced') AS rejected_payers,
       (SELECT count(*) FROM c_reason WHERE reason IS NOT NULL AND paid_status = 'Nicht gezahlt') AS rejected_lines,
       (SELECT arg_min(inv_number, CAST(split_part(inv_number, '-', 2) AS BIGINT)) FROM g_invoices) AS first_number,
       (SELECT arg_max(inv_number, CAST(split_part(inv_number, '-', 2) AS BIGINT)) FROM g_invoices) AS last_number
