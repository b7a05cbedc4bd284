-- base: drinks
SELECT first_name, last_name, purchase_date,
       coalesce(string_agg(DISTINCT product, ', ' ORDER BY product), '') AS products,
       CAST(count(DISTINCT product) AS INTEGER) AS product_count
FROM unbilled GROUP BY first_name, last_name, purchase_date
