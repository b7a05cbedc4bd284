-- base: court
SELECT first_name, last_name, total, bookings FROM g_totals
