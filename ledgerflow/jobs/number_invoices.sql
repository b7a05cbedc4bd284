-- base: drinks
SELECT n.first_name, n.last_name, n.rank, h.high_water + n.rank AS seq,
       '2024-' || CAST(h.high_water + n.rank AS VARCHAR) AS inv_number
FROM numbered n CROSS JOIN high_water h
