-- base: drinks
SELECT reason, first_name, last_name, purchased_at, product, quantity, amount, paid_status, note
FROM b_reason WHERE reason IS NOT NULL
