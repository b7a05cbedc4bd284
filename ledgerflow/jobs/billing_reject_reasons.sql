-- base: drinks
SELECT stage, reason, first_name, last_name FROM rejects
