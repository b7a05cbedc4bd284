SELECT play_date, start_time, end_time, players, duration, amount, paid_status, court, count(*) AS copies
FROM court_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM court_bookings b
  WHERE b.play_date IS NOT DISTINCT FROM l.play_date AND b.start_time IS NOT DISTINCT FROM l.start_time
    AND b.end_time IS NOT DISTINCT FROM l.end_time AND b.players IS NOT DISTINCT FROM l.players
    AND b.duration IS NOT DISTINCT FROM l.duration AND b.amount IS NOT DISTINCT FROM l.amount
    AND b.paid_status IS NOT DISTINCT FROM l.paid_status AND b.court IS NOT DISTINCT FROM l.court)
GROUP BY ALL
