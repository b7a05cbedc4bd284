-- base: court
SELECT u.raw_play_date AS play_date, u.raw_start_time AS start_time, u.raw_end_time AS end_time, u.players,
       u.duration, u.raw_amount AS amount, u.paid_status, u.court
FROM c_unbilled u JOIN g_invoices i USING (first_name, last_name)
