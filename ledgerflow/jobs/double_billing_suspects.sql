-- base: drinks
, suspects AS (
  SELECT u.*, (SELECT count(*) FROM ledger l WHERE l.first_name = u.first_name AND l.last_name = u.last_name
                 AND l.purchased_at = u.purchased_at) AS ledger_rows,
         (SELECT count(*) FROM ledger l WHERE l.first_name = u.first_name AND l.last_name = u.last_name
                 AND l.purchased_at = u.purchased_at AND l.product IS NOT DISTINCT FROM u.product) AS alike
  FROM unbilled u
)
SELECT first_name, last_name, purchased_at, purchase_date, product, quantity, amount, paid_status, note, ledger_rows,
       alike > 0 AS same_product
FROM suspects WHERE ledger_rows > 0
