-- Common steps of the drinks jobs, as DuckDB common table expressions.
params AS (
  SELECT DATE '2024-12-06' AS run_date, DATE '2024-12-06' AS completion_date, 'Nicht gezahlt' AS unpaid
),
b_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(purchased_at, '(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})')
         THEN try_strptime(purchased_at, '%d.%m.%Y %H:%M') END AS p_ts,
    CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d{1,2})?')
         THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS p_amount,
    CASE WHEN regexp_full_match(quantity, '-?\d+(\.\d+)?')
         THEN TRY_CAST(regexp_extract(quantity, '^(-?\d+)', 1) AS INTEGER) END AS p_quantity
  FROM drink_bookings
),
b_reason AS (
  SELECT *,
    CASE WHEN p_ts IS NULL THEN 'bad_date'
         WHEN p_amount IS NULL THEN 'bad_amount'
         WHEN p_quantity IS NULL THEN 'bad_quantity'
         WHEN first_name IS NULL OR last_name IS NULL THEN 'bad_name' END AS reason
  FROM b_parsed
),
valid AS (
  SELECT first_name, last_name, p_ts AS purchased_at, CAST(p_ts AS DATE) AS purchase_date, product,
         p_quantity AS quantity, p_amount AS amount, paid_status, note,
         purchased_at AS raw_purchased_at, quantity AS raw_quantity, amount AS raw_amount
  FROM b_reason WHERE reason IS NULL
),
ledger AS (
  SELECT first_name, last_name,
    CASE WHEN regexp_full_match(purchased_at, '(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})')
         THEN try_strptime(purchased_at, '%d.%m.%Y %H:%M') END AS purchased_at,
    product,
    CASE WHEN regexp_full_match(quantity, '-?\d+(\.\d+)?')
         THEN TRY_CAST(regexp_extract(quantity, '^(-?\d+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d{1,2})?')
         THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amount,
    paid_status, note
  FROM billed_ledger
),
unbilled AS (
  SELECT v.* FROM valid v
  WHERE v.paid_status = 'Nicht gezahlt'
    AND NOT EXISTS (
      SELECT 1 FROM ledger l
      WHERE l.first_name IS NOT DISTINCT FROM v.first_name
        AND l.last_name IS NOT DISTINCT FROM v.last_name
        AND l.purchased_at IS NOT DISTINCT FROM v.purchased_at
        AND l.product IS NOT DISTINCT FROM v.product
        AND l.quantity IS NOT DISTINCT FROM v.quantity
        AND l.amount IS NOT DISTINCT FROM v.amount
        AND l.paid_status IS NOT DISTINCT FROM v.paid_status
        AND l.note IS NOT DISTINCT FROM v.note)
),
payer_totals AS (
  SELECT first_name, last_name,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_price,
         CAST(count(DISTINCT purchase_date) AS INTEGER) AS item_count,
         count(*) AS lines
  FROM unbilled GROUP BY first_name, last_name
),
grp AS (
  SELECT max(CASE WHEN role = 'member' THEN group_id END) AS member_id,
         max(CASE WHEN role = 'guest' THEN group_id END) AS guest_id,
         max(CASE WHEN role = 'company' THEN group_id END) AS company_id,
         max(CASE WHEN role = 'guest' THEN url END) AS guest_url
  FROM contact_groups
),
contact_ids AS (
  SELECT c.*, list_transform(c.groups, lambda u: TRY_CAST(regexp_extract(u, '([^/]*)$', 1) AS BIGINT)) AS group_ids
  FROM contacts c
),
labelled AS (
  SELECT ci.*,
    CASE WHEN len(group_ids) = 1 AND group_ids[1] = grp.member_id THEN 'Mitglied'
         WHEN len(group_ids) = 1 AND group_ids[1] = grp.guest_id THEN 'Gast' END AS label,
    coalesce(list_contains(group_ids, grp.company_id), false) AS in_company
  FROM contact_ids ci CROSS JOIN grp
),
person AS (SELECT * FROM labelled WHERE NOT in_company),
roster_pc AS (SELECT *, regexp_replace(trim(postcode), '\.0$', '') AS pc FROM roster),
roster_clean AS (
  SELECT first_name, last_name, gender,
    CASE WHEN gender = 'Männlich' THEN 'Herr' ELSE 'Frau' END AS salutation,
    CASE WHEN length(pc) < 5 THEN lpad(pc, 5, '0') ELSE pc END AS postcode,
    replace(replace(phone, ' ', ''), '/', '') AS phone,
    replace(replace(mobile, ' ', ''), '/', '') AS mobile,
    email, street, city, payment_type, iban, bic, mandate
  FROM roster_pc
),
payers AS (SELECT DISTINCT first_name, last_name FROM unbilled),
with_roster AS (
  SELECT p.first_name, p.last_name, r.salutation, r.postcode, r.phone, r.mobile, r.email, r.street,
         r.city, r.payment_type, r.iban, r.bic, r.mandate
  FROM payers p LEFT JOIN roster_clean r ON p.first_name = r.first_name AND p.last_name = r.last_name
),
matches AS (
  SELECT w.first_name, w.last_name, w.postcode, c.id AS contact_id, c.label, c.method_of_payment
  FROM with_roster w LEFT JOIN person c
    ON w.first_name = c.first_name AND w.last_name = c.family_name AND w.postcode = c.zip
),
match_agg AS (
  SELECT first_name, last_name, count(*) AS match_rows, max(contact_id) AS any_contact,
         max(label) AS any_label, max(method_of_payment) AS any_method
  FROM matches GROUP BY first_name, last_name
),
outcomes AS (
  SELECT first_name, last_name, match_rows,
    CASE WHEN match_rows > 1 THEN 'ambiguous_match'
         WHEN any_contact IS NULL THEN 'no_contact'
         WHEN any_label IS NULL THEN 'unknown_group'
         ELSE 'invoiced' END AS outcome,
    CASE WHEN match_rows = 1 THEN any_contact END AS contact_id,
    CASE WHEN match_rows = 1 THEN any_label END AS label,
    CASE WHEN match_rows = 1 THEN any_method END AS method_of_payment
  FROM match_agg
),
billable AS (
  SELECT first_name, last_name, contact_id, label, method_of_payment FROM outcomes WHERE outcome = 'invoiced'
),
sequences AS (
  SELECT invoice_id, inv_number, invoice_date,
         TRY_CAST(regexp_extract(inv_number, '^2024-(\d+)', 1) AS BIGINT) AS seq
  FROM issued_invoices
  WHERE invoice_date >= DATE '2024-01-01' AND regexp_matches(inv_number, '^2024-(\d+)')
),
high_water AS (
  SELECT CAST(coalesce(max(seq), 0) AS BIGINT) AS high_water FROM sequences WHERE seq IS NOT NULL
),
numbered AS (
  SELECT b.*, CAST(row_number() OVER (ORDER BY b.first_name, b.last_name) AS BIGINT) AS rank
  FROM billable b
),
invoices AS (
  SELECT '2024-' || CAST(h.high_water + n.rank AS VARCHAR) AS inv_number,
         n.first_name, n.last_name, n.contact_id, DATE '2024-12-06' AS invoice_date,
         t.total_price, t.item_count,
         CASE WHEN n.method_of_payment = 1 THEN 'debit' WHEN n.method_of_payment = 2 THEN 'account'
              ELSE 'other' END AS payment_information,
         h.high_water + n.rank AS seq
  FROM numbered n JOIN payer_totals t USING (first_name, last_name) CROSS JOIN high_water h
),
rejects AS (
  SELECT 'booking' AS stage, reason, first_name, last_name FROM b_reason
  WHERE reason IS NOT NULL AND paid_status = 'Nicht gezahlt'
  UNION ALL
  SELECT 'payer', outcome, first_name, last_name FROM outcomes WHERE outcome <> 'invoiced'
)
