-- base: drinks
SELECT first_name, last_name, purchased_at, product, quantity, amount, paid_status, note FROM billed_ledger
UNION ALL
SELECT u.first_name, u.last_name, u.raw_purchased_at, u.product, u.raw_quantity, u.raw_amount, u.paid_status, u.note
FROM unbilled u JOIN billable b USING (first_name, last_name)
