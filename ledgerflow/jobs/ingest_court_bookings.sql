-- base: court
SELECT play_date, start_time, end_time, booked_at, players, first_name, last_name, partner, duration, amount,
       paid_status, court
FROM c_valid
