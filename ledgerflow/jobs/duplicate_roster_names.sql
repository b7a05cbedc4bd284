WITH distinct_rows AS (
  SELECT first_name, last_name, gender, postcode, phone, mobile, email, street, city, payment_type, iban, bic,
         mandate, count(*) AS n
  FROM roster GROUP BY ALL
), normalised AS (
  SELECT *, regexp_replace(trim(postcode), '\.0$', '') AS pc FROM distinct_rows
)
SELECT first_name, last_name, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       coalesce(list_sort(list(DISTINCT CASE WHEN length(pc) < 5 THEN lpad(pc, 5, '0') ELSE pc END)
                FILTER (WHERE pc IS NOT NULL)), []) AS postcodes
FROM normalised GROUP BY first_name, last_name HAVING sum(n) > 1
