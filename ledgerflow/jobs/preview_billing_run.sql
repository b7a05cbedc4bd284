-- base: drinks
SELECT o.outcome, count(*) AS payers, CAST(sum(t.lines) AS BIGINT) AS lines,
       CAST(sum(t.total_price) AS DECIMAL(28,2)) AS amount
FROM outcomes o JOIN payer_totals t USING (first_name, last_name)
GROUP BY o.outcome
