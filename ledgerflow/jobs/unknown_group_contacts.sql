-- base: drinks
SELECT id, first_name, family_name, groups, group_ids FROM person WHERE label IS NULL
