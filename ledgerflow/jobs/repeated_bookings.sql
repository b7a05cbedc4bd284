-- base: drinks
, reps AS (
  SELECT first_name, last_name, purchased_at, product, quantity, amount, paid_status, note, count(*) AS copies
  FROM drink_bookings GROUP BY ALL HAVING count(*) > 1
), led AS (
  SELECT first_name, last_name, purchased_at, product, quantity, amount, paid_status, note, count(*) AS n
  FROM billed_ledger GROUP BY ALL
)
SELECT r.first_name, r.last_name, r.purchased_at, r.product, r.quantity, r.amount, r.paid_status, r.note,
       r.copies, coalesce(l.n, 0) AS ledger_copies
FROM reps r LEFT JOIN led l
  ON l.first_name IS NOT DISTINCT FROM r.first_name AND l.last_name IS NOT DISTINCT FROM r.last_name
 AND l.purchased_at IS NOT DISTINCT FROM r.purchased_at AND l.product IS NOT DISTINCT FROM r.product
 AND l.quantity IS NOT DISTINCT FROM r.quantity AND l.amount IS NOT DISTINCT FROM r.amount
 AND l.paid_status IS NOT DISTINCT FROM r.paid_status AND l.note IS NOT DISTINCT FROM r.note
