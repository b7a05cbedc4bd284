-- base: drinks
, days AS (
  SELECT u.first_name, u.last_name, u.purchase_date, CAST(sum(u.quantity) AS BIGINT) AS drinks,
         CAST(sum(u.amount) AS DECIMAL(28,2)) AS amount,
         coalesce(string_agg(DISTINCT u.product, ', ' ORDER BY u.product), '') AS products
  FROM unbilled u JOIN billable b USING (first_name, last_name)
  GROUP BY u.first_name, u.last_name, u.purchase_date
)
SELECT first_name, last_name,
       CAST(row_number() OVER (PARTITION BY first_name, last_name ORDER BY purchase_date) AS INTEGER) AS position,
       'Getränkebuchung am ' || strftime(purchase_date, '%d.%m.%Y') || ', Anzahl Getränke: '
         || CAST(drinks AS VARCHAR) || ' aus Listenposten: ' || products AS title,
       1 AS quantity, amount AS unit_price,
       CASE WHEN purchase_date = DATE '2024-12-06'
            THEN 'Abrechnung laut ausliegender Getränkeliste - Buchungstag als Abrechnungstag gesetzt'
            ELSE 'Preise siehe Preisliste' END AS description,
       CAST(0 AS DECIMAL(5,2)) AS tax_rate, ' ' AS tax_name,
       'https://accounts.example.org/api/v2.0/billing-account/1001' AS billing_account
FROM days
