-- base: court
, l_names AS (
  SELECT *,
    string_split(replace(replace(replace(players, '  ', ' '), '; ', ';'), ' ;', ';'), ';')[1] AS payer,
    string_split(replace(replace(replace(players, '  ', ' '), '; ', ';'), ' ;', ';'), ';')[2] AS partner
  FROM c_ledger
)
SELECT play_date, start_time, end_time,
       strftime(play_date, '%d.%m.%Y') || ' ' || start_time AS booked_at,
       players,
       CASE WHEN regexp_full_match(payer, '([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)')
            THEN replace(regexp_extract(payer, '^([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)$', 1), '- ', '-') END AS first_name,
       CASE WHEN regexp_full_match(payer, '([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)')
            THEN replace(regexp_extract(payer, '^([^\t\n\x0B\f\r\x{85}\p{Z}]+)[\t\n\x0B\f\r\x{85}\p{Z}]+(.+)$', 2), '- ', '-') END AS last_name,
       partner, duration, amount, paid_status, court
FROM l_names
