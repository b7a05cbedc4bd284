-- base: court
SELECT 'booking' AS stage, reason, p_first AS first_name, p_last AS last_name
FROM c_reason WHERE reason IS NOT NULL AND paid_status = 'Nicht gezahlt'
UNION ALL
SELECT 'payer', outcome, first_name, last_name FROM outcomes WHERE outcome <> 'invoiced'
