-- base: court
SELECT o.outcome, count(*) AS payers, CAST(sum(t.bookings) AS BIGINT) AS lines,
       CAST(sum(t.total) AS DECIMAL(28,2)) AS amount
FROM outcomes o JOIN g_totals t USING (first_name, last_name)
GROUP BY o.outcome
