-- base: drinks
SELECT * FROM roster_clean
