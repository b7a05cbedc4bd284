-- base: court
SELECT reason, play_date, start_time, end_time, players, duration, amount, paid_status, court
FROM c_reason WHERE reason IS NOT NULL
