WITH p AS (
  SELECT *, TRY_CAST(regexp_extract(inv_number, '^(\d{4})-(\d+)', 2) AS BIGINT) AS s
  FROM issued_invoices
)
SELECT invoice_id, inv_number, invoice_date, contact_id, total_price, kind,
       CASE WHEN regexp_matches(inv_number, '^(\d{4})-(\d+)') AND s IS NOT NULL
            THEN CAST(regexp_extract(inv_number, '^(\d{4})-(\d+)', 1) AS INTEGER) END AS number_year,
       CASE WHEN regexp_matches(inv_number, '^(\d{4})-(\d+)') THEN s END AS seq
FROM p
