WITH read AS (
  SELECT regexp_extract(inv_number, '^(\d{4})-(\d+)', 1) AS y, TRY_CAST(regexp_extract(inv_number, '^(\d{4})-(\d+)', 2) AS BIGINT) AS seq, source
  FROM (
    SELECT inv_number, 'service' AS source FROM issued_invoices
    UNION ALL
    SELECT i.inv_number, 'run' FROM run_invoices i JOIN billing_runs r USING (run_id)
    WHERE r.committed_at IS NOT NULL AND r.kind IN ('drinks', 'guest_play')
  )
),
numbers AS (SELECT DISTINCT CAST(y AS INTEGER) AS number_year, seq, source FROM read WHERE seq > 0),
ends AS (
  SELECT number_year, seq, coalesce(lag(seq) OVER (PARTITION BY number_year ORDER BY seq), 0) AS before
  FROM numbers WHERE source = 'service'
)
SELECT e.number_year, e.before + 1 AS first_missing, e.seq - 1 AS last_missing, e.seq - e.before - 1 AS missing,
       (SELECT count(*) FROM numbers n WHERE n.source = 'run' AND n.number_year = e.number_year AND n.seq > e.before AND n.seq < e.seq) AS committed
FROM ends e WHERE e.seq > e.before + 1
