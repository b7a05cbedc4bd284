-- base: drinks
SELECT * FROM with_roster
