WITH history AS (
  SELECT i.* FROM run_invoices i JOIN billing_runs r USING (run_id)
  WHERE r.committed_at IS NOT NULL AND r.kind IN ('drinks', 'guest_play')
),
found AS (
  SELECT h.*, (SELECT count(*) FROM issued_invoices s WHERE s.inv_number = h.inv_number) AS copies FROM history h
)
SELECT f.run_id, f.inv_number, f.contact_id, f.total_price, f.copies,
       CASE WHEN f.copies = 0 THEN 'missing' WHEN f.copies > 1 THEN 'ambiguous'
            WHEN s.total_price = f.total_price AND s.contact_id IS NOT DISTINCT FROM f.contact_id THEN 'delivered'
            ELSE 'changed' END AS status,
       s.invoice_id, s.total_price AS issued_total
FROM found f LEFT JOIN issued_invoices s ON s.inv_number = f.inv_number AND f.copies = 1
