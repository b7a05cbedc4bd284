-- base: drinks
SELECT 2024 AS run_year, high_water, '2024-' || CAST(high_water + 1 AS VARCHAR) AS next_number FROM high_water
