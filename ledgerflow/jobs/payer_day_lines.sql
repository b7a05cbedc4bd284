-- base: drinks
SELECT first_name, last_name, purchase_date,
       list({'purchased_at': purchased_at, 'product': product, 'quantity': quantity, 'amount': amount}
            ORDER BY purchased_at, product NULLS FIRST, quantity, amount) AS lines
FROM unbilled GROUP BY first_name, last_name, purchase_date
