-- base: drinks
, traced AS (
  SELECT b.*,
    CASE WHEN paid_status IS DISTINCT FROM 'Nicht gezahlt' THEN 'not_on_account'
         WHEN reason IS NOT NULL THEN reason
         WHEN EXISTS (
           SELECT 1 FROM ledger l
           WHERE l.first_name = b.first_name AND l.last_name = b.last_name AND l.purchased_at = b.p_ts
             AND l.product IS NOT DISTINCT FROM b.product AND l.quantity = b.p_quantity AND l.amount = b.p_amount
             AND l.paid_status = b.paid_status AND l.note IS NOT DISTINCT FROM b.note) THEN 'billed_before' END AS settled
  FROM b_reason b
)
SELECT t.first_name, t.last_name, t.purchased_at, t.product, t.quantity, t.amount, t.paid_status, t.note,
       coalesce(t.settled, o.outcome) AS outcome, CASE WHEN t.settled IS NULL THEN i.inv_number END AS inv_number
FROM traced t LEFT JOIN outcomes o USING (first_name, last_name) LEFT JOIN invoices i USING (first_name, last_name)
