-- base: court
SELECT players, cleaned, p_first AS first_name, p_last AS last_name, partner FROM c_split
