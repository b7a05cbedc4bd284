-- base: drinks
SELECT first_name, last_name, CAST(sum(amount) AS DECIMAL(28,2)) AS open_amount, count(*) AS open_lines,
       CAST(sum(quantity) AS BIGINT) AS open_quantity, min(purchased_at) AS first_purchase,
       max(purchased_at) AS last_purchase
FROM unbilled GROUP BY first_name, last_name
