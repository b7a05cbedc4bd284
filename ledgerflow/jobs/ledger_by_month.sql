-- base: drinks
, months AS (
  SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS m, 1 AS l, 0 AS b, 0 AS u, 0 AS amount FROM ledger
  UNION ALL SELECT CAST(date_trunc('month', purchase_date) AS DATE), 0, 1, 0, 0 FROM valid WHERE paid_status = 'Nicht gezahlt'
  UNION ALL SELECT CAST(date_trunc('month', purchase_date) AS DATE), 0, 0, 1, amount FROM unbilled
)
SELECT m AS purchase_month, CAST(sum(l) AS BIGINT) AS ledger_rows, CAST(sum(b) - sum(u) AS BIGINT) AS billed_rows,
       CAST(sum(u) AS BIGINT) AS unbilled_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS unbilled_amount
FROM months GROUP BY m
