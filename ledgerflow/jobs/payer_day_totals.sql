-- base: drinks
SELECT first_name, last_name, purchase_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS drinks,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM unbilled GROUP BY first_name, last_name, purchase_date
