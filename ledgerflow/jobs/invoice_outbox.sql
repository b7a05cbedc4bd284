-- base: drinks
, o_days AS (
  SELECT u.first_name, u.last_name, u.purchase_date, CAST(sum(u.quantity) AS BIGINT) AS drinks,
         CAST(sum(u.amount) AS DECIMAL(28,2)) AS amount,
         coalesce(string_agg(DISTINCT u.product, ', ' ORDER BY u.product), '') AS products
  FROM unbilled u JOIN billable b USING (first_name, last_name)
  GROUP BY u.first_name, u.last_name, u.purchase_date
), o_items AS (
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
  FROM o_days
), o_nested AS (
  SELECT first_name, last_name,
         list({'position': position, 'title': title, 'quantity': quantity, 'unit_price': unit_price,
               'description': description, 'tax_rate': tax_rate, 'tax_name': tax_name,
               'billing_account': billing_account} ORDER BY position) AS items
  FROM o_items GROUP BY first_name, last_name
)
SELECT i.inv_number, i.invoice_date, i.contact_id,
       'https://accounts.example.org/api/v2.0/contact-details/' || CAST(i.contact_id AS VARCHAR) AS related_address,
       coalesce(c.salutation, '') || ' ' || coalesce(c.first_name, '') || ' ' || coalesce(c.family_name, '')
         || chr(13) || chr(10) || coalesce(c.street, '') || chr(13) || chr(10)
         || coalesce(c.zip, '') || ' ' || coalesce(c.city, '') AS receiver,
       i.payment_information, 'revenue' AS kind, CAST(1003 AS BIGINT) AS selection_acc, i.total_price,
       coalesce(n.items, []) AS items
FROM invoices i
LEFT JOIN o_nested n USING (first_name, last_name)
LEFT JOIN contacts c ON c.id = i.contact_id
