-- base: court
SELECT first_name, last_name,
       CAST(row_number() OVER (PARTITION BY first_name, last_name
            ORDER BY play_date, start_time, end_time, court, amount, duration NULLS FIRST) AS INTEGER) AS position,
       'Gastspielerposten am ' || booked_at || ', Dauer: ' || coalesce(duration, '') AS title,
       1 AS quantity, CAST(amount AS DECIMAL(28,2)) AS unit_price,
       'Informationen zur Gästenutzung siehe Gästeordnung des Vereins' AS description,
       CAST(0 AS DECIMAL(5,2)) AS tax_rate, ' ' AS tax_name,
       'https://accounts.example.org/api/v2.0/billing-account/1002' AS billing_account
FROM c_unbilled
