SELECT i.run_id, r.kind, r.run_date, r.committed_at, i.inv_number, i.invoice_date, i.contact_id, i.first_name, i.last_name,
       i.payment_information, i.total_price, i.item_count
FROM run_invoices i JOIN billing_runs r USING (run_id)
WHERE r.committed_at IS NOT NULL AND r.kind IN ('drinks', 'guest_play')
