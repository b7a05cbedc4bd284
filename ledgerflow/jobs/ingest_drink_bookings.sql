-- base: drinks
SELECT first_name, last_name, purchased_at, purchase_date, product, quantity, amount, paid_status, note
FROM valid
