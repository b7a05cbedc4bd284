-- base: drinks
SELECT u.first_name, u.last_name, u.raw_purchased_at AS purchased_at, u.product, u.raw_quantity AS quantity,
       u.raw_amount AS amount, u.paid_status, u.note
FROM unbilled u JOIN billable b USING (first_name, last_name)
