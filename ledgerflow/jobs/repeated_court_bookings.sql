WITH reps AS (
  SELECT play_date, start_time, end_time, players, duration, amount, paid_status, court, count(*) AS copies
  FROM court_bookings GROUP BY ALL HAVING count(*) > 1
), led AS (
  SELECT play_date, start_time, end_time, players, duration, amount, paid_status, court, count(*) AS n
  FROM court_ledger GROUP BY ALL
)
SELECT r.play_date, r.start_time, r.end_time, r.players, r.duration, r.amount, r.paid_status, r.court,
       r.copies, coalesce(l.n, 0) AS ledger_copies
FROM reps r LEFT JOIN led l
  ON l.play_date IS NOT DISTINCT FROM r.play_date AND l.start_time IS NOT DISTINCT FROM r.start_time
 AND l.end_time IS NOT DISTINCT FROM r.end_time AND l.players IS NOT DISTINCT FROM r.players
 AND l.duration IS NOT DISTINCT FROM r.duration AND l.amount IS NOT DISTINCT FROM r.amount
 AND l.paid_status IS NOT DISTINCT FROM r.paid_status AND l.court IS NOT DISTINCT FROM r.court
