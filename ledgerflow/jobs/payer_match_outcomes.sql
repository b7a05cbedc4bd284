-- base: drinks
SELECT o.first_name, o.last_name, o.outcome, o.contact_id, o.label, t.total_price AS open_amount,
       t.lines AS open_lines
FROM outcomes o JOIN payer_totals t USING (first_name, last_name)
