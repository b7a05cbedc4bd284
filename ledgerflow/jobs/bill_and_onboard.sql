-- base: combined
SELECT '2024-' || CAST((SELECT high_water FROM mark) + row_number() OVER (ORDER BY first_name, last_name) AS VARCHAR) AS inv_number,
       first_name, last_name, new_guest, contact_id, DATE '2024-12-06' AS invoice_date, drinks_amount, guest_amount, total_price, item_count,
       CASE method WHEN 1 THEN 'debit' WHEN 2 THEN 'account' ELSE 'other' END AS payment_information
FROM (SELECT * FROM known UNION ALL SELECT * FROM new_guests) JOIN owed USING (first_name, last_name)
