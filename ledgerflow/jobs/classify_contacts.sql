-- base: drinks
SELECT id, group_ids, label FROM labelled
