-- base: drinks
SELECT first_name, last_name, purchased_at, CAST(purchased_at AS DATE) AS purchase_date, product,
       quantity, amount, paid_status, note
FROM ledger
