-- Common steps of the guest-fee jobs, as DuckDB common table expressions.
c_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(play_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})')
         THEN CAST(try_strptime(play_date, '%d.%m.%Y') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(start_time, '(\d{1,2}):(\d{2}) Uhr')
          AND CAST(regexp_extract(start_time, '^(\d{1,2})', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(start_time, ':(\d{2})', 1) AS INTEGER) <= 59
         THEN lpad(regexp_extract(start_time, '^(\d{1,2})', 1), 2, '0') || ':'
              || regexp_extract(start_time, ':(\d{2})', 1) || ':00' END AS p_start,
    CASE WHEN regexp_full_match(end_time, '(\d{1,2}):(\d{2}) Uhr')
          AND CAST(regexp_extract(end_time, '^(\d{1,2})', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(end_time, ':(\d{2})', 1) AS INTEGER) <= 59
         THEN lpad(regexp_extract(end_time, '^(\d{1,2})', 1), 2, '0') || ':'
              || regexp_extract(end_time, ':(\d{2})', 1) || ':00' END AS p_end,
    CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d{1,2})?')
         THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS p_amount,
    replace(replace(replace(players, '  ', ' '), '; ', ';'), ' ;', ';') AS cleaned
  FROM court_bookings
),
c_names AS (
  SELECT *,
    string_split(cleaned, ';')[1] AS payer,
    string_split(cleaned, ';')[2] AS partner
  FROM c_parsed
),
c_split AS (
  SELECT *,
    CASE WHEN regexp_full_match(payer, '([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)')
         THEN replace(regexp_extract(payer, '^([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)$', 1), '- ', '-') END AS p_first,
    CASE WHEN regexp_full_match(payer, '([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)')
         THEN replace(regexp_extract(payer, '^([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)$', 2), '- ', '-') END AS p_last
  FROM c_names
),
c_reason AS (
  SELECT *,
    CASE WHEN p_date IS NULL THEN 'bad_date'
         WHEN p_start IS NULL OR p_end IS NULL THEN 'bad_time'
         WHEN p_amount IS NULL THEN 'bad_amount'
         WHEN p_first IS NULL OR p_last IS NULL THEN 'bad_name' END AS reason
  FROM c_split
),
c_valid AS (
  SELECT p_date AS play_date, p_start AS start_time, p_end AS end_time,
         strftime(p_date, '%d.%m.%Y') || ' ' || p_start AS booked_at,
         players, p_first AS first_name, p_last AS last_name, partner, duration, p_amount AS amount,
         paid_status, court,
         play_date AS raw_play_date, start_time AS raw_start_time, end_time AS raw_end_time, amount AS raw_amount
  FROM c_reason WHERE reason IS NULL
),
c_ledger AS (
  SELECT
    CASE WHEN regexp_full_match(play_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})')
         THEN CAST(try_strptime(play_date, '%d.%m.%Y') AS DATE) END AS play_date,
    CASE WHEN regexp_full_match(start_time, '(\d{1,2}):(\d{2}) Uhr')
          AND CAST(regexp_extract(start_time, '^(\d{1,2})', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(start_time, ':(\d{2})', 1) AS INTEGER) <= 59
         THEN lpad(regexp_extract(start_time, '^(\d{1,2})', 1), 2, '0') || ':'
              || regexp_extract(start_time, ':(\d{2})', 1) || ':00' END AS start_time,
    CASE WHEN regexp_full_match(end_time, '(\d{1,2}):(\d{2}) Uhr')
          AND CAST(regexp_extract(end_time, '^(\d{1,2})', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(end_time, ':(\d{2})', 1) AS INTEGER) <= 59
         THEN lpad(regexp_extract(end_time, '^(\d{1,2})', 1), 2, '0') || ':'
              || regexp_extract(end_time, ':(\d{2})', 1) || ':00' END AS end_time,
    players, duration,
    CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d{1,2})?')
         THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amount,
    paid_status, court
  FROM court_ledger
),
c_unbilled AS (
  SELECT v.* FROM c_valid v
  WHERE v.paid_status = 'Nicht gezahlt'
    AND NOT EXISTS (
      SELECT 1 FROM c_ledger l
      WHERE l.play_date IS NOT DISTINCT FROM v.play_date
        AND l.start_time IS NOT DISTINCT FROM v.start_time
        AND l.end_time IS NOT DISTINCT FROM v.end_time
        AND l.players IS NOT DISTINCT FROM v.players
        AND l.duration IS NOT DISTINCT FROM v.duration
        AND l.amount IS NOT DISTINCT FROM v.amount
        AND l.paid_status IS NOT DISTINCT FROM v.paid_status
        AND l.court IS NOT DISTINCT FROM v.court)
),
g_totals AS (
  SELECT first_name, last_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS bookings
  FROM c_unbilled GROUP BY first_name, last_name
),
grp AS (
  SELECT max(CASE WHEN role = 'member' THEN group_id END) AS member_id,
         max(CASE WHEN role = 'guest' THEN group_id END) AS guest_id,
         max(CASE WHEN role = 'company' THEN group_id END) AS company_id
  FROM contact_groups
),
labelled AS (
  SELECT c.*,
    CASE WHEN len(c.gids) = 1 AND c.gids[1] = grp.member_id THEN 'Mitglied'
         WHEN len(c.gids) = 1 AND c.gids[1] = grp.guest_id THEN 'Gast' END AS label,
    coalesce(list_contains(c.gids, grp.company_id), false) AS in_company
  FROM (SELECT *, list_transform(groups, lambda u: TRY_CAST(regexp_extract(u, '([^/]*)$', 1) AS BIGINT)) AS gids
        FROM contacts) c CROSS JOIN grp
),
person AS (SELECT * FROM labelled WHERE NOT in_company),
roster_clean AS (
  SELECT first_name, last_name,
         CASE WHEN length(pc) < 5 THEN lpad(pc, 5, '0') ELSE pc END AS postcode
  FROM (SELECT *, regexp_replace(trim(postcode), '\.0$', '') AS pc FROM roster)
),
matches AS (
  SELECT p.first_name, p.last_name, c.id AS contact_id, c.label, c.method_of_payment
  FROM g_totals p
  LEFT JOIN roster_clean r ON p.first_name = r.first_name AND p.last_name = r.last_name
  LEFT JOIN person c ON r.first_name = c.first_name AND r.last_name = c.family_name AND r.postcode = c.zip
),
outcomes AS (
  SELECT first_name, last_name,
    CASE WHEN count(*) > 1 THEN 'ambiguous_match'
         WHEN max(contact_id) IS NULL THEN 'no_contact'
         WHEN max(label) IS NULL THEN 'unknown_group'
         ELSE 'invoiced' END AS outcome,
    max(contact_id) AS contact_id, max(method_of_payment) AS method_of_payment
  FROM matches GROUP BY first_name, last_name
),
high_water AS (
  SELECT CAST(coalesce(max(seq), 0) AS BIGINT) AS high_water
  FROM (SELECT TRY_CAST(regexp_extract(inv_number, '^2024-(\d+)', 1) AS BIGINT) AS seq
        FROM issued_invoices
        WHERE invoice_date >= DATE '2024-01-01' AND regexp_matches(inv_number, '^2024-(\d+)'))
  WHERE seq IS NOT NULL
),
g_invoices AS (
  SELECT '2024-' || CAST(h.high_water + row_number() OVER (ORDER BY o.first_name, o.last_name) AS VARCHAR) AS inv_number,
         o.first_name, o.last_name, o.contact_id, DATE '2024-12-06' AS invoice_date,
         t.total AS total_price, CAST(t.bookings AS INTEGER) AS item_count,
         CASE WHEN o.method_of_payment = 1 THEN 'debit' WHEN o.method_of_payment = 2 THEN 'account'
              ELSE 'other' END AS payment_information
  FROM outcomes o JOIN g_totals t USING (first_name, last_name) CROSS JOIN high_water h
  WHERE o.outcome = 'invoiced'
)
