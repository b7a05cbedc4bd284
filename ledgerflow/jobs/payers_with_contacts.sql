-- base: drinks
SELECT * FROM matches
