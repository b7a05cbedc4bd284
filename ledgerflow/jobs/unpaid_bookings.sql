SELECT first_name, last_name, purchased_at, product, quantity, amount, paid_status, note
FROM drink_bookings WHERE paid_status = 'Nicht gezahlt'
