-- base: drinks
, last_billed AS (
  SELECT first_name, last_name, max(purchased_at) AS last_billed_at
  FROM ledger WHERE purchased_at IS NOT NULL GROUP BY first_name, last_name
)
SELECT u.first_name, u.last_name, u.purchased_at, u.purchase_date, u.product, u.quantity, u.amount,
       u.paid_status, u.note, lb.last_billed_at
FROM unbilled u JOIN last_billed lb ON u.first_name = lb.first_name AND u.last_name = lb.last_name
WHERE u.purchased_at <= lb.last_billed_at
