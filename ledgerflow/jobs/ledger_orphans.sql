SELECT first_name, last_name, purchased_at, product, quantity, amount, paid_status, note, count(*) AS copies
FROM billed_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM drink_bookings b
  WHERE b.first_name IS NOT DISTINCT FROM l.first_name AND b.last_name IS NOT DISTINCT FROM l.last_name
    AND b.purchased_at IS NOT DISTINCT FROM l.purchased_at AND b.product IS NOT DISTINCT FROM l.product
    AND b.quantity IS NOT DISTINCT FROM l.quantity AND b.amount IS NOT DISTINCT FROM l.amount
    AND b.paid_status IS NOT DISTINCT FROM l.paid_status AND b.note IS NOT DISTINCT FROM l.note)
GROUP BY ALL
